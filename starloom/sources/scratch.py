"""Helpers to materialize and cache intermediate results while tolerating executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.files import ManagedFolder


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path inside the shared folder that `spark.checkpoint.dir` names."""
    return f"{_get_scratch_root(spark).rstrip('/')}/starloom-{label}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once, write it to the shared scratch folder and read it back.

    This truncates the lineage and gives the planner accurate size statistics. The files are
    deleted when the application exits.
    """
    spark = rows.sparkSession
    folder = ManagedFolder(spark, _get_scratch_root(spark), "starloom-step")
    folder.remove_on_exit()
    rows.write.parquet(f"{folder.path}/rows", compression="zstd")
    return spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame lazily and unpersist it when the context exits.

    Partitions lost with an executor are recomputed.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `persisted`, but eager, so joins within the context get accurate size statistics."""
    with persisted(rows):
        rows.count()
        yield rows


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory.

    If none is configured, set one up in Spark's warehouse that is deleted on application exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    tmp_folder = ManagedFolder(
        spark, spark.conf.get("spark.sql.warehouse.dir"), "starloom-scratch"
    )
    tmp_folder.remove_on_exit()
    sc.setCheckpointDir(tmp_folder.path)
    return sc.getCheckpointDir()
