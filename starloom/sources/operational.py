"""Readers for the operational source tables that feed the warehouse."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.functions.dates import timestamp_literal
from starloom.operators.concurrency import run_concurrently
from starloom.operators.conform import conform
from starloom.operators.prefilter import MAX_USEFUL_KEYS, prefilter
from starloom.operators.sizes import is_small_input
from starloom.schemas import DEFAULT_MONEY_SCALE, source_schema
from starloom.sources.scratch import cached

# Source table names, in the same order as the fields of `OrderSources`.
ORDER_TABLES = ("customers", "order_headers", "order_lines", "invoices", "payments")

# Prefiltering the related tables only pays off when at most this fraction of orders is selected.
MAX_NARROWED_SHARE = 0.25


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, a file or a folder, without applying a declared schema."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_source(
    spark: SparkSession, folder: str, name: str, money_scale: int = DEFAULT_MONEY_SCALE
) -> DataFrame:
    """Read a source table and conform it to its declared schema.

    A missing column raises an error instead of being read as null.
    """
    return conform(read_raw(spark, folder, name), source_schema(name, money_scale))


def read_sources(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several source tables concurrently and return them in the order given."""
    return run_concurrently(
        spark, *[partial(read_source, spark, folder, name) for name in names]
    )


def entered_by(cutoff: datetime) -> Column:
    """Return a predicate for rows entered in the source system at or before `cutoff`."""
    return col("entered_at") <= timestamp_literal(cutoff)


@dataclass(frozen=True)
class OrderSources:
    """The five source tables of the order fact. Document numbers are their primary keys."""

    customers: DataFrame
    orders: DataFrame
    lines: DataFrame
    invoices: DataFrame
    payments: DataFrame

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, folder: str, money_scale: int = DEFAULT_MONEY_SCALE
    ) -> OrderSources:
        """Read the tables from Parquet exports whose prices have `money_scale` decimal places."""
        readers = [
            partial(read_source, spark, folder, name, money_scale)
            for name in ORDER_TABLES
        ]
        return cls(*run_concurrently(spark, *readers))

    def entered_by(self, cutoff: datetime) -> OrderSources:
        """Filter every table to the rows entered at or before `cutoff`."""
        is_entered = entered_by(cutoff)
        return OrderSources(
            **{name: df.where(is_entered) for name, df in vars(self).items()}
        )

    def dated_by(self, day: date) -> OrderSources:
        """Filter orders, invoices and payments to business dates on or before `day`."""
        return replace(
            self,
            orders=self.orders.where(col("order_date") <= day),
            invoices=self.invoices.where(col("invoice_date") <= day),
            payments=self.payments.where(col("payment_date") <= day),
        )

    @contextmanager
    def narrowed_to(self, orders: DataFrame) -> Iterator[OrderSources]:
        """Yield these sources restricted to `orders`, a subset of `self.orders`.

        For a small subset, unrelated lines, invoices and payments are filtered out at scan time to
        avoid shuffling them. Otherwise, the joins that build the fact table drop them.
        """
        if is_small_input(self.lines):
            yield replace(self, orders=orders)
            return
        with cached(orders):
            if orders.count() > min(
                MAX_USEFUL_KEYS, MAX_NARROWED_SHARE * self.orders.count()
            ):
                yield replace(self, orders=orders)
                return
            with cached(prefilter(self.invoices, orders, "order_number")) as invoices:
                lines = prefilter(self.lines, orders, "order_number")
                payments = prefilter(self.payments, invoices, "invoice_number")
                yield OrderSources(self.customers, orders, lines, invoices, payments)


def split_by_entry_time(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows entered at or before `cutoff` and rows entered after it."""
    return df.where(entered_by(cutoff)), df.where(~entered_by(cutoff))
