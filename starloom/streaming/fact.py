"""Streaming job that maintains the order fact table from orders, lines, invoices and payments."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from starloom.functions.measures import line_amount
from starloom.operators.concurrency import run_concurrently
from starloom.operators.frames import union_by_name
from starloom.operators.joins import semi_join_keys
from starloom.plans.fact import assemble_fact, with_known_customer
from starloom.schemas import (
    BIGINT,
    DEFAULT_MONEY_SCALE,
    DATE,
    STRING,
    fact_schema,
    money_type,
    schema_of,
)
from starloom.sources.partitions import by_key_range
from starloom.sources.scratch import cached
from starloom.sources.table import TableProperties, Table
from starloom.streaming.job import Batch, Feeds, StreamJob

_FEEDS = _HEADERS, _LINES, _INVOICES, _PAYMENTS = (
    "order_headers",
    "order_lines",
    "invoices",
    "payments",
)
_MEASURES = ("quantity", "usd_amount")


class FactStream(StreamJob):
    """Updates `fact` on every batch to match a full rebuild from all rows received so far.

    Join state lives in two append-only tables, which also buffer child rows that arrive before
    their parents. `by_order` stores each order's header, invoices and per-batch line totals, and
    `by_invoice` stores each invoice's order and payments. All three tables are range-partitioned by
    document number, so a batch reads and rewrites only the partitions of the affected orders.
    Unlike in the daily load, paid orders can still be updated.
    """

    def __init__(
        self,
        customers: DataFrame,
        location: str,
        legacy_lag: bool = False,
        money_scale: int = DEFAULT_MONEY_SCALE,
    ) -> None:
        def make_table(name: str, key: str, schema: StructType) -> Table:
            path = f"{location}/{name}"
            return Table(customers.sparkSession, path, schema, [key], by_key_range(key))

        order_state_schema = schema_of(
            order_number=STRING,
            feed=STRING,
            customer_id=BIGINT,
            order_date=DATE,
            invoice_number=STRING,
            invoice_date=DATE,
            quantity=BIGINT,
            usd_amount=money_type(money_scale),
        )
        invoice_state_schema = schema_of(
            invoice_number=STRING,
            feed=STRING,
            order_number=STRING,
            payment_number=STRING,
            payment_date=DATE,
        )
        self.customers = customers
        self.legacy_lag = legacy_lag
        self.money_scale = money_scale
        self.fact = make_table(
            "fact_order_current", "order_number", fact_schema(money_scale)
        )
        self.by_order = make_table(
            "received_by_order", "order_number", order_state_schema
        )
        self.by_invoice = make_table(
            "received_by_invoice", "invoice_number", invoice_state_schema
        )

    def stream(self, feeds: Feeds) -> DataFrame:
        read_feed = partial(feeds.read, money_scale=self.money_scale)
        return union_by_name(
            read_feed(name).withColumn("feed", lit(name)) for name in _FEEDS
        )

    def apply(self, batch: Batch) -> None:
        batch_df = batch.rows
        append_invoice_state = partial(
            self.by_invoice.append, batch_df.dropna(subset="invoice_number")
        )
        run_concurrently(
            self.fact.spark,
            lambda: batch.write_once(
                self.by_order, partial(self._add_to_orders, batch_df)
            ),
            lambda: batch.write_once(self.by_invoice, append_invoice_state),
        )
        if not self.fact.exists():
            self.fact.append(self._built(self.by_order.read(), self.by_invoice.read()))
            return
        # Payments have no order number, so look it up through their invoice.
        paid_invoices = _filter_by_feed(
            _stored(self.by_invoice, _filter_by_feed(batch_df, _PAYMENTS)), _INVOICES
        )
        with cached(
            _stored(self.by_order, union_by_name([batch_df, paid_invoices]))
        ) as order_state:
            self.fact.upsert(
                self._built(order_state, _stored(self.by_invoice, order_state))
            )

    def _add_to_orders(self, batch_df: DataFrame, properties: TableProperties) -> None:
        """Append the batch to `by_order`.

        An order's lines differ only in the two measures, so they aggregate to a single row.
        """
        order_rows = batch_df.dropna(subset="order_number").withColumn(
            "usd_amount", line_amount()
        )
        group_cols = [
            name for name in self.by_order.schema.names if name not in _MEASURES
        ]
        self.by_order.append(_sum_measures(order_rows, group_cols), properties)

    def _built(self, order_state: DataFrame, invoice_state: DataFrame) -> DataFrame:
        orders = with_known_customer(
            _filter_by_feed(order_state, _HEADERS), self.customers
        )
        totals = _sum_measures(_filter_by_feed(order_state, _LINES), ["order_number"])
        invoices = _filter_by_feed(order_state, _INVOICES)
        payments = _filter_by_feed(invoice_state, _PAYMENTS)
        return assemble_fact(orders, totals, invoices, payments, self.legacy_lag)


def _filter_by_feed(df: DataFrame, feed: str) -> DataFrame:
    return df.where(col("feed") == feed)


def _sum_measures(df: DataFrame, group_cols: list[str]) -> DataFrame:
    return df.groupBy(group_cols).agg(*[F.sum(name).alias(name) for name in _MEASURES])


def _stored(table: Table, lookup_df: DataFrame) -> DataFrame:
    """Return the rows of `table` that match a non-null key in `lookup_df`."""
    keys_df = lookup_df.select(table.key).dropna()
    return semi_join_keys(table.read_near(keys_df), keys_df.distinct())
