"""Shared Spark session and sample data fixtures."""

import os
import sys
from pathlib import Path

import pytest

from starloom.operators import hot_keys, sequences, sizes
from starloom.session import build_session
from starloom.sources import operational
from tests.odd_tables import make_edge_case_tables
from tests.support import write_sources

# The tests run thousands of tiny jobs, so tune the JVM for fast compilation and process startup.
_JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=1g",
    *["-Djdk.lang.Process.launchMechanism=vfork"] * (sys.platform == "linux"),
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(_JVM_OPTIONS),
            "spark.ui.showConsoleProgress": "false",
            # Fail on plans too large for codegen instead of silently falling back to a slower path.
            "spark.sql.codegen.fallback": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("odd"), make_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty source directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def data_dirs(sample_dir, odd_dir, empty_dir) -> list[str]:
    """Return the sample, edge-case and empty source directories for use in a single test."""
    return [sample_dir, odd_dir, empty_dir]


@pytest.fixture
def as_if_large(monkeypatch) -> None:
    """Force the large-input code paths and lower the hot key threshold to a few rows."""
    monkeypatch.setattr(sizes, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(hot_keys, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(hot_keys, "HOT_IN_SAMPLE", 4)
    monkeypatch.setattr(operational, "MAX_NARROWED_SHARE", 1.0)
    monkeypatch.setattr(sequences, "SLICE_ROWS", 10)
