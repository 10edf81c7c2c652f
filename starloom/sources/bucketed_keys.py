"""A bucketed index of a table's keys, so that joins do not shuffle the stored keys."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.sizes import get_shuffle_partitions
from starloom.sources.files import Folder


class BucketedKeys:
    """A bucketed index of the distinct values of a string column at a given table version.

    The index is derived data and is rebuilt whenever its version differs from the table's.
    """

    def __init__(self, spark: SparkSession, path: str, column: str) -> None:
        self.spark = spark
        self.column = column
        self._folder = Folder(spark, path)

    def read(self, version: str, table_df: DataFrame) -> DataFrame:
        """Return the keys of `table_df` at `version`, scanning it only to rebuild a stale index."""
        metadata = self._folder.read_json("_note") or {}
        if metadata.get("state") != version:
            metadata = {"state": version, "buckets": get_shuffle_partitions(table_df)}
            self._write(table_df, metadata, overwrite=True)
        return self.spark.table(self._declared(metadata["buckets"]))

    def extend(
        self, old_version: str | None, new_version: str, added_df: DataFrame
    ) -> None:
        """Append the added keys and advance to `new_version` if the index is at `old_version`."""
        metadata = self._folder.read_json("_note")
        if metadata and metadata["state"] == old_version:
            self._write(added_df, {**metadata, "state": new_version}, overwrite=False)

    def _write(self, df: DataFrame, metadata: dict, overwrite: bool) -> None:
        self._folder.write_json("_note", {})
        keys_df = (
            df.select(self.column)
            .distinct()
            .repartition(metadata["buckets"], self.column)
        )
        keys_df.write.insertInto(self._declared(metadata["buckets"]), overwrite)
        self._folder.write_json("_note", metadata)

    def _declared(self, num_buckets: int) -> str:
        """Register an external table over the key files and return its name.

        This is needed because Spark only reads bucketing metadata from the catalog.
        """
        location = self._folder.uri("keys")
        table_name = (
            f"starloom_keys_{sha256(location.encode()).hexdigest()[:16]}_{num_buckets}"
        )
        escaped_uri = location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({self.column} string) USING parquet"
            f" CLUSTERED BY ({self.column}) INTO {num_buckets} BUCKETS LOCATION '{escaped_uri}'"
        )
        self.spark.catalog.refreshTable(table_name)
        return table_name
