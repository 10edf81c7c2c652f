"""Streaming jobs that maintain the customer dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from starloom.history.dimension import CUSTOMER, Entity, VersionedDimension
from starloom.operators.selection import top_per_group
from starloom.schemas import BIGINT, STRING, TIMESTAMP, schema_of
from starloom.sources.loads import append_new_rows
from starloom.sources.partitions import by_key_range
from starloom.sources.scratch import cached
from starloom.sources.table import Table
from starloom.streaming.job import Batch, Feeds, StreamJob

FIRST_RECORD = schema_of(id=BIGINT, name=STRING, first_entered_at=TIMESTAMP)


class NewCustomerStream(StreamJob):
    """Inserts each customer's first record into `dimension` and ignores later records.

    Records must arrive in `entered_at` order. Ties are broken by name in descending order.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        path = f"{location}/dim_customer_first_seen"
        self.dimension = Table(spark, path, FIRST_RECORD, ["id"], by_key_range("id"))

    def stream(self, feeds: Feeds) -> DataFrame:
        return feeds.read("customers").where(col("id").isNotNull())

    def apply(self, batch: Batch) -> None:
        earliest_records = top_per_group(
            batch.rows, ["id"], ["entered_at", desc("name")], 1, "_rank"
        )
        append_new_rows(
            self.dimension,
            earliest_records.withColumnRenamed("entered_at", "first_entered_at"),
        )


class HistoryStream(StreamJob):
    """Merges a change log into a versioned `dimension`, handling late and duplicate changes."""

    def __init__(
        self, spark: SparkSession, location: str, entity: Entity = CUSTOMER
    ) -> None:
        self.dimension = VersionedDimension(spark, location, entity)

    def stream(self, feeds: Feeds) -> DataFrame:
        return feeds.read(f"{self.dimension.entity.name}_changes")

    def apply(self, batch: Batch) -> None:
        with cached(batch.rows) as changes:
            self.dimension.merge(changes)
