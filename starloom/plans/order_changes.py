"""Change data capture (CDC) for order updates and deletes. Each order's highest `change_id` wins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from starloom.operators.frames import union_by_name
from starloom.operators.selection import latest_per_key
from starloom.schemas import BIGINT, BOOLEAN, DATE, SOURCE_SCHEMAS, STRING, schema_of
from starloom.sources.loads import append_new_rows, upsert_latest
from starloom.sources.partitions import by_key_range
from starloom.sources.table import Table

ORDER_STATE = schema_of(
    order_number=STRING,
    customer_id=BIGINT,
    order_date=DATE,
    last_change_id=BIGINT,
    is_deleted=BOOLEAN,
)


def _has_known_op() -> Column:
    return coalesce(col("op").isin("update", "delete"), lit(False))


def changed_states(changes: DataFrame) -> DataFrame:
    """Convert each update or delete to the resulting `ORDER_STATE` row."""
    return changes.where(_has_known_op()).select(
        "order_number",
        "customer_id",
        "order_date",
        col("change_id").alias("last_change_id"),
        (col("op") == "delete").alias("is_deleted"),
    )


def initial_states(orders: DataFrame) -> DataFrame:
    """Convert each order to its initial `ORDER_STATE` row, before any changes."""
    return orders.select(
        "order_number",
        "customer_id",
        "order_date",
        lit(None).cast(BIGINT).alias("last_change_id"),
        lit(False).alias("is_deleted"),
    )


def apply_order_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all changes to the orders. Updates are upserts and insert missing or deleted orders."""
    changed = latest_per_key(
        changed_states(changes), ["order_number"], ["last_change_id"]
    )
    unchanged = initial_states(orders).join(changed, "order_number", "left_anti")
    return _drop_deleted(union_by_name([unchanged, changed]))


class OrderBook:
    """A persisted order table that accepts change batches in any order.

    Cancelled orders are kept as tombstones (`is_deleted`), so a late-arriving change with a lower
    `change_id` cannot restore them. Changes with an unknown `op` are quarantined in `rejected`.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.states = Table(
            spark,
            f"{location}/orders",
            ORDER_STATE,
            ["order_number"],
            by_key_range("order_number"),
        )
        self.rejected = Table(
            spark,
            f"{location}/rejected_order_changes",
            SOURCE_SCHEMAS["order_changes"],
            ["change_id"],
        )

    def add_orders(self, orders: DataFrame) -> int:
        """Insert orders that are not yet stored and return the number inserted."""
        return append_new_rows(self.states, initial_states(orders))

    def merge(self, changes: DataFrame) -> int:
        """Upsert one batch of changes and return the number of orders changed."""
        append_new_rows(self.rejected, changes.where(~_has_known_op()).distinct())
        return upsert_latest(self.states, changed_states(changes), "last_change_id")

    def read(self) -> DataFrame:
        """Return the current orders, excluding soft-deleted ones."""
        return _drop_deleted(self.states.read())


def _drop_deleted(states: DataFrame) -> DataFrame:
    return states.where(~col("is_deleted")).drop("is_deleted")
