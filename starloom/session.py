"""Spark session setup, tuned for the jobs. Job results do not depend on these settings."""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark import SparkFiles
from pyspark.sql import SparkSession

# Static configs, which can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A load or streaming micro-batch reuses more compiled plans than the default limit of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These apply unless the cluster or `spark-submit` sets them.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # If every partition is this small, AQE uses a shuffled hash join and skips sorting both sides.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # AQE regenerates the plan description on every re-plan, which is slow in the detailed mode.
    "spark.sql.ui.explainMode": "simple",
    # Listing a few years of monthly partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # No stream drops late rows, so state keeps growing. Store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHIP_PACKAGE_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the settings above, overridden by `settings`.

    If `master` is omitted, the one passed to `spark-submit` is used.
    """
    session_conf = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("starloom").config(map=session_conf)
    spark = (builder.master(master) if master else builder).getOrCreate()
    submit_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SETTINGS.items():
        if key not in session_conf and not submit_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that executors can import it without having it installed."""
    package_dir = Path(__file__).resolve().parent
    archive = Path(SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}.zip")
    with _SHIP_PACKAGE_LOCK:
        # If the package is not a directory, it came from an archive that Spark already shipped.
        if archive.exists() or not package_dir.is_dir():
            return
        archive.parent.mkdir(exist_ok=True)
        with ZipFile(archive, "x") as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.write(module, module.relative_to(package_dir.parent))
        spark.sparkContext.addPyFile(archive.as_uri())
