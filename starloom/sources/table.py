"""Crash-recoverable writes to plain partitioned Parquet tables.

`spark.read.parquet(path)` returns exactly a table's rows. Every write is fully staged first. New
files are then moved into the table, and Spark's writer overwrites the partitions that lose rows.
Readers may see intermediate states. If the job is interrupted, the next use of the `Table`
completes the write from the staged data. Only one job at a time may therefore use the `Table`;
other jobs should read the directory directly.

Next to the table, `_work/<name>/` holds the staged data during a write, plus a small metadata file
with the declared schema and the progress of the jobs that write to the table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starloom.operators.conform import SchemaMismatch, conform, quoted
from starloom.operators.frames import empty_df
from starloom.operators.joins import skew_join
from starloom.operators.sizes import is_small_input
from starloom.schemas import BOOLEAN, extend_schema
from starloom.sources.files import Folder, ManagedFolder
from starloom.sources.partitions import Partitioning
from starloom.sources.scratch import persisted

log = logging.getLogger(__name__)

TableProperties = Mapping[str, str | int]


@dataclass(frozen=True)
class _TableMetadata:
    """Persisted table metadata. `unfinished` holds the fields of an in-progress `_StagedWrite`."""

    layout: str
    marks: TableProperties = field(default_factory=dict)
    unfinished: dict | None = None


@dataclass(frozen=True)
class _StagedWrite:
    """A write whose `staged` files overwrite the `replaced` partitions and append to any others."""

    staged: str
    replaced: list[str]


class Table:
    """A Parquet table with a declared schema. Writes are conformed to the schema by column name.

    `key` lists the columns that upserts and deletes match on. Keys need not be unique, and matching
    is null-safe. Upserts and deletes are cheapest when `partitioning` is derived from a key column.
    `sort_by` sorts the rows within each file to enable data skipping.

    Every write accepts `properties`: small values, such as a streaming batch ID, that are committed
    atomically with the rows. A restarted job can read them from `marks` to recover its progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        partitioning: Partitioning | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.partitioning = partitioning or Partitioning()
        self.sort_by = list(sort_by)
        parent, separator, name = self.path.rpartition("/")
        self._folder = Folder(spark, self.path)
        self._work = Folder(spark, f"{parent}{separator}_work/{name}")
        self._layout = f"{schema.simpleString()} by {dict(self.partitioning.columns)}"

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return self._note() is not None

    def create(self) -> Table:
        """Create an empty table if it does not exist, and return `self`."""
        if not self.exists():
            self.append(empty_df(self.spark, self.schema))
        return self

    @property
    def marks(self) -> TableProperties:
        """The latest committed value of each table property."""
        return metadata.marks if (metadata := self._note()) else {}

    def read(self, partition_glob: str = "") -> DataFrame:
        """Read all rows, or only the partitions that match a glob such as "is_open=true".

        The DataFrame is valid until a write replaces those partitions; materialize it to use it
        after that.
        """
        if not self.exists():
            return self._scan([])
        return self._scan(
            self._folder.matches(partition_glob) if partition_glob else [""]
        )

    def read_near(self, lookup_df: DataFrame) -> DataFrame:
        """Read a superset of the rows that match `lookup_df` on the partitioning source column.

        Large tables are pruned to the partitions that can contain a match.
        """
        table_df = self.read()
        if self.partitioning.source not in lookup_df.columns or is_small_input(
            table_df
        ):
            return table_df
        return self._scan(
            self.partitioning.row_counts(lookup_df).keys() & self._folders()
        )

    def append(self, df: DataFrame, properties: TableProperties | None = None) -> int:
        """Append `df` and return the number of rows written."""
        return self.replace_folders(None, df, properties)

    def overwrite(
        self, df: DataFrame, properties: TableProperties | None = None
    ) -> int:
        """Overwrite the whole table with `df` and return the number of rows written."""
        return self.replace_folders("", df, properties)

    def replace_folders(
        self,
        prefix: str | None,
        df: DataFrame,
        properties: TableProperties | None = None,
        on_staged: Callable[[DataFrame], object] | None = None,
    ) -> int:
        """Truncate the partitions starting with `prefix`, append `df` and return its row count.

        The new rows may belong to any partition. `on_staged` is called with the staged rows before
        the table changes, and can abort the write by raising.
        """
        stale_partitions = [
            name
            for name in self._folders()
            if prefix is not None and name.startswith(prefix)
        ]
        with self._staged(conform(df, self.schema)) as staging_path:
            staged_df = self._scan([""], staging_path)
            if on_staged is not None:
                on_staged(staged_df)
            row_count = staged_df.count()
            self._commit(
                _StagedWrite(staging_path, stale_partitions),
                properties,
                has_rows=row_count > 0,
            )
        return row_count

    def upsert(
        self,
        df: DataFrame,
        properties: TableProperties | None = None,
        delete_when: Column | None = None,
    ) -> int:
        """Upsert `df`, replacing all rows with matching keys, and return the upserted row count.

        A row that satisfies `delete_when` only deletes its key and is not counted.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key to replace or delete rows by")
        is_upsert = lit(True) if delete_when is None else ~delete_when.eqNullSafe(True)
        changes_df = conform(
            df.withColumn("_stays", is_upsert),
            extend_schema(self.schema, _stays=BOOLEAN),
        )
        with persisted(changes_df):
            partition_counts = self.partitioning.row_counts(changes_df, "_stays")
            keys_df = changes_df.select(self.key).distinct()
            stale_partitions = sorted(self._folders_holding(keys_df, partition_counts))
            unchanged_df = skew_join(
                self._scan(stale_partitions),
                keys_df,
                self.key,
                "left_anti",
                null_safe=True,
            )
            with self._staged(
                unchanged_df.unionByName(changes_df.where("_stays").drop("_stays"))
            ) as staging_path:
                self._commit(
                    _StagedWrite(staging_path, stale_partitions),
                    properties,
                    has_rows=any(partition_counts.values()),
                )
        return sum(partition_counts.values())

    def delete(
        self, keys_df: DataFrame, properties: TableProperties | None = None
    ) -> None:
        """Delete all rows with the given keys."""
        null_columns = {
            name: lit(None) for name in self.schema.names if name not in self.key
        }
        self.upsert(
            keys_df.withColumns(null_columns), properties, delete_when=lit(True)
        )

    def _folders(self) -> list[str]:
        return self.partitioning.folders_in(self._folder) if self.exists() else []

    def _folders_holding(
        self, keys_df: DataFrame, incoming_partitions: Collection[str]
    ) -> Collection[str]:
        if self.partitioning.source in self.key or not self.partitioning.columns:
            return set(self._folders()).intersection(incoming_partitions)
        matched_df = skew_join(
            self.read(), keys_df, self.key, "left_semi", null_safe=True
        )
        return self.partitioning.row_counts(matched_df).keys()

    def _scan(
        self, partitions: Collection[str], base_path: str | None = None
    ) -> DataFrame:
        if not partitions:
            return empty_df(self.spark, self.schema)
        base_path = base_path or self.path
        reader = self.spark.read.schema(self.schema).option("basePath", base_path)
        df = reader.parquet(*[f"{base_path}/{name}" for name in sorted(partitions)])
        return df.select(*map(quoted, self.schema.names))

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Stage `df` with the table's partition layout and yield the staging path.

        The files are removed on exit unless an unfinished write still needs them.
        """
        staging_dir = ManagedFolder(self.spark, self._work.path, "staged")
        path = f"{staging_dir.path}/rows"
        df = self.partitioning.with_columns(df)
        if self.partitioning.columns:
            # Rebalance so that small partitions get one file and large ones are split across tasks.
            df = df.hint("rebalance", *self.partitioning.columns)
        try:
            self._writer(df).parquet(path)
            yield path
        finally:
            pending_write = (self._work.read_json("note") or {}).get("unfinished")
            if not pending_write or pending_write["staged"] != path:
                staging_dir.remove()

    def _note(self) -> _TableMetadata | None:
        """Load the metadata and recover any interrupted write. Return None if there is no table."""
        fields = self._work.read_json("note")
        if fields is None:
            if self._folder.matches("*"):
                raise FileExistsError(
                    f"{self.path} holds files that no `Table` has written"
                )
            return None
        metadata = _TableMetadata(**fields)
        if metadata.layout != self._layout:
            raise SchemaMismatch(
                f"{self.path} holds {metadata.layout}, not {self._layout}"
            )
        if metadata.unfinished is not None:
            log.warning(
                "finishing a stopped write to %s from %s", self.path, self._work.path
            )
            self._finish(metadata)
        return metadata

    def _commit(
        self, write: _StagedWrite, properties: TableProperties | None, has_rows: bool
    ) -> None:
        previous = self._note()
        metadata = _TableMetadata(
            self._layout, {**(previous.marks if previous else {}), **(properties or {})}
        )
        if previous is None and not has_rows:
            write = replace(write, replaced=[self.partitioning.first_folder])
        if has_rows or write.replaced:
            metadata = replace(metadata, unfinished=asdict(write))
        if metadata != previous:
            self._work.write_json("note", asdict(metadata))
        if metadata.unfinished:
            self._finish(metadata)

    def _finish(self, metadata: _TableMetadata) -> None:
        """Apply the staged write to the table. This operation is idempotent."""
        write = _StagedWrite(**metadata.unfinished)
        staging_dir = Folder(self.spark, write.staged)
        if not staging_dir.exists():
            raise FileNotFoundError(
                f"{self.path} is half written, and {staging_dir.path} is gone"
            )
        staged_partitions = set(self.partitioning.folders_in(staging_dir))
        stale_partitions = set(write.replaced)
        for name in staged_partitions - stale_partitions:
            staging_dir.move_files(name, self._folder)
        if staged_partitions & stale_partitions:
            df = self.partitioning.with_columns(
                self._scan(staged_partitions & stale_partitions, staging_dir.path)
            )
            writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
            writer.parquet(self.path, "overwrite")
        # Dynamic overwrite skips partitions with no incoming rows, so truncate those explicitly.
        if stale_partitions - staged_partitions:
            self._empty(stale_partitions - staged_partitions)
        self._work.write_json("note", asdict(replace(metadata, unfinished=None)))

    def _empty(self, partitions: Collection[str]) -> None:
        """Truncate each partition, leaving a zero-row file so readers can infer the schema."""
        existing = set(filter(self._folder.exists, partitions))
        already_empty = (
            existing - self.partitioning.row_counts(self._scan(existing)).keys()
            if existing
            else ()
        )
        schema_only_df = empty_df(self.spark, self.schema).drop(
            *self.partitioning.columns
        )
        for name in set(partitions).difference(already_empty):
            schema_only_df.write.parquet(f"{self.path}/{name}", "overwrite")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partitioning.columns, *self.sort_by)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        return writer.partitionBy(list(self.partitioning.columns))


def save(
    df: DataFrame, path: str, validate: Callable[[DataFrame], object] | None = None
) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back.

    If `validate` raises on the staged rows, the table is left unchanged.
    """
    table = Table(df.sparkSession, path, df.schema)
    table.replace_folders("", df, on_staged=validate)
    return table.read()
