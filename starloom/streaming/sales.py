"""Streaming jobs that maintain the sales totals."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.measures import line_amount, total, total_usd, usd
from starloom.operators.frames import union_by_name
from starloom.operators.selection import latest_per_key
from starloom.plans.fact import order_totals
from starloom.plans.order_changes import changed_states, initial_states
from starloom.schemas import BIGINT, BOOLEAN, DATE, MONEY, STRING, schema_of
from starloom.sources.partitions import by_key_range, by_year
from starloom.sources.scratch import cached
from starloom.sources.table import TableProperties, Table
from starloom.streaming.job import Batch, Feeds, StreamJob

PRODUCT_DAILY_SALES_SCHEMA = schema_of(
    entry_date=DATE,
    product_id=BIGINT,
    category=STRING,
    line_count=BIGINT,
    total_quantity=BIGINT,
    total_usd_amount=MONEY,
)
BOOKED_DAILY_SALES_SCHEMA = schema_of(
    order_date=DATE, order_count=BIGINT, usd_amount=MONEY
)
BOOKED_ORDER_SCHEMA = schema_of(
    order_number=STRING,
    order_date=DATE,
    last_change_id=BIGINT,
    is_deleted=BOOLEAN,
    usd_amount=MONEY,
)


class ProductSalesStream(StreamJob):
    """Maintains running `totals` per product and entry date as order lines arrive."""

    output_mode = "update"

    def __init__(self, products: DataFrame, location: str) -> None:
        self.categories = products.select(col("id").alias("product_id"), "category")
        self.totals = Table(
            products.sparkSession,
            f"{location}/product_sales_by_entry_day",
            PRODUCT_DAILY_SALES_SCHEMA,
            key=["entry_date", "product_id"],
            partitioning=by_year("entry_date"),
        )

    def stream(self, feeds: Feeds) -> DataFrame:
        entry_date = col("entered_at").cast("date").alias("entry_date")
        return (
            feeds.read("order_lines")
            .groupBy(entry_date, "product_id")
            .agg(
                count("*").alias("line_count"),
                total("quantity").alias("total_quantity"),
                total_usd(line_amount()).alias("total_usd_amount"),
            )
        )

    def apply(self, batch: Batch) -> None:
        self.totals.upsert(batch.rows.join(self.categories, "product_id", "left"))


class BookedSalesStream(StreamJob):
    """Maintains `totals` per order date from a stream of order date changes and cancellations.

    State is initialized from the given orders and lines. `orders` tracks each order's booking date,
    so a change only needs to subtract its amount from one date and add it to another.
    """

    def __init__(self, orders: DataFrame, lines: DataFrame, location: str) -> None:
        spark = orders.sparkSession
        path = f"{location}/booked_orders"
        key = "order_number"
        self.orders = Table(spark, path, BOOKED_ORDER_SCHEMA, [key], by_key_range(key))
        self.totals = Table(
            spark, f"{location}/booked_sales", BOOKED_DAILY_SALES_SCHEMA, ["order_date"]
        )
        # Store orphan lines as a soft-deleted order, because a later update may create the order.
        self._opening = (
            initial_states(orders)
            .join(
                order_totals(lines.dropna(subset=["order_number"])),
                "order_number",
                "full",
            )
            .fillna({"is_deleted": True})
        )

    def open_books(self) -> None:
        """Write the initial state if it does not exist yet. Called by `start`."""
        if not self.orders.exists():
            self.orders.overwrite(self._opening)
        if not self.totals.exists():
            self.totals.overwrite(
                _aggregate_by_order_date(
                    _build_booking_deltas(self.orders.read(), lit(1))
                )
            )

    def start(
        self, feeds: Feeds, checkpoint_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        self.open_books()
        return super().start(feeds, checkpoint_dir, trigger_interval)

    def stream(self, feeds: Feeds) -> DataFrame:
        return feeds.read("order_changes")

    def apply(self, batch: Batch) -> None:
        # Write the totals first: upserting the orders overwrites their previous bookings.
        with cached(self._moves(batch.rows)) as order_updates:
            batch.write_once(self.totals, partial(self._rebook, order_updates))
            self.orders.upsert(order_updates)

    def _moves(self, changes: DataFrame) -> DataFrame:
        """Return the new state of each changed order, with its previous state in `old`."""
        latest_states = latest_per_key(
            changed_states(changes), ["order_number"], ["last_change_id"]
        )
        existing_orders = self.orders.read_near(changes).join(
            latest_states, "order_number", "left_semi"
        )
        previous_states = existing_orders.select(
            "order_number", struct("*").alias("old")
        )
        previous_change_id = col("old.last_change_id")
        return (
            latest_states.join(previous_states, "order_number", "left")
            .where(
                previous_change_id.isNull()
                | (previous_change_id < col("last_change_id"))
            )
            .withColumn("usd_amount", usd("old.usd_amount"))
        )

    def _rebook(self, order_updates: DataFrame, properties: TableProperties) -> None:
        deltas = union_by_name(
            [
                _build_booking_deltas(order_updates, lit(1)),
                _build_booking_deltas(order_updates.select("old.*"), lit(-1)),
            ]
        )
        daily_totals = _aggregate_by_order_date(
            union_by_name([self.totals.read(), deltas])
        )
        self.totals.overwrite(daily_totals.where(col("order_count") > 0), properties)


def _build_booking_deltas(orders: DataFrame, sign: Column) -> DataFrame:
    return orders.where(~col("is_deleted")).select(
        "order_date",
        sign.alias("order_count"),
        (sign * col("usd_amount")).alias("usd_amount"),
    )


def _aggregate_by_order_date(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy("order_date").agg(
        F.sum("order_count").alias("order_count"),
        total_usd("usd_amount").alias("usd_amount"),
    )
