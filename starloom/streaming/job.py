"""Base classes for streaming jobs that read file feeds and apply each batch to tables exactly once.

A feed is a directory `<feeds>/<table>/` where the source system lands Parquet files. Spark may
replay a batch after a restart, so every write is either idempotent or goes through
`Batch.write_once`. No job uses a watermark: a payment or a correction may arrive years late and
must still be processed.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.schemas import DEFAULT_MONEY_SCALE, source_schema
from starloom.sources.table import TableProperties, Table

_UNLIMITED_FILE_AGE = "3650000d"


@dataclass(frozen=True)
class Feeds:
    """Reads the feeds under `folder`. `max_batch_bytes` limits each feed's input per batch."""

    spark: SparkSession
    folder: str
    max_batch_bytes: int | None = None

    def read(
        self, table_name: str, money_scale: int = DEFAULT_MONEY_SCALE
    ) -> DataFrame:
        """Read a source table as a stream, using its declared schema."""
        reader = self.spark.readStream.schema(source_schema(table_name, money_scale))
        # By default, Spark skips files that are more than a week older than the newest file.
        reader = reader.option("maxFileAge", _UNLIMITED_FILE_AGE)
        if self.max_batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", self.max_batch_bytes)
        return reader.parquet(f"{self.folder}/{table_name}")


@dataclass(frozen=True)
class Batch:
    """A single micro-batch. `stream` is the query ID that Spark stores in the checkpoint."""

    rows: DataFrame
    stream: str
    number: int

    def write_once(
        self, table: Table, write_fn: Callable[[TableProperties], object]
    ) -> None:
        """Call `write_fn` unless this batch has already been committed to the table.

        `write_fn` must commit the properties it receives. Raises `ValueError` if the table was
        written from a different checkpoint, since its batch IDs refer to different data.
        """
        properties = table.marks
        if properties.get("stream", self.stream) != self.stream:
            raise ValueError(f"{table.path} was filled from another checkpoint")
        if properties.get("batch", -1) < self.number:
            write_fn({"stream": self.stream, "batch": self.number})


class StreamJob(ABC):
    """Base class for jobs that define a stream and apply its micro-batches to target tables."""

    output_mode = "append"

    @abstractmethod
    def stream(self, feeds: Feeds) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch: Batch) -> None:
        """Apply a micro-batch to the target tables. Replaying the last batch must be idempotent."""

    def start(
        self, feeds: Feeds, checkpoint_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job.

        With a `trigger_interval` such as "5 minutes", the query runs indefinitely. Otherwise it
        stops after processing the files that are currently available.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.apply(Batch(batch_df, query_id, batch_id))

        trigger = (
            {"availableNow": True}
            if trigger_interval is None
            else {"processingTime": trigger_interval}
        )
        return (
            self.stream(feeds)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def run(self, feeds: Feeds, checkpoint_dir: str) -> None:
        """Process the files that have arrived since the last run, blocking until done."""
        self.start(feeds, checkpoint_dir).awaitTermination()
