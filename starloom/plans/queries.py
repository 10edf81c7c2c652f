"""Predefined queries that run the warehouse loads against a directory of source tables.

Each query loads a new warehouse in the shared scratch directory and returns the stored result.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.functions.dates import date_key
from starloom.operators.frames import union_by_name
from starloom.operators.history import diff_rows
from starloom.periods import FINAL_RUN, FIRST_RUN, PLACEHOLDER_DATE
from starloom.plans.catch_up import catch_up
from starloom.plans.fact import join_order_documents, build_order_fact
from starloom.plans.order_changes import OrderBook, apply_order_changes
from starloom.plans.stored_fact import flag_repaired
from starloom.plans.warehouse import Warehouse, fact_table
from starloom.sources.loads import delete_by_keys
from starloom.sources.operational import (
    OrderSources,
    entered_by,
    read_source,
    read_sources,
    split_by_entry_time,
)
from starloom.sources.partitions import by_key_range
from starloom.sources.scratch import materialize, scratch_path
from starloom.sources.table import Table


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def fact_order_accumulating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accumulating snapshot fact table of orders, invoices and payments."""
    fact = fact_table(spark, scratch_path(spark, "fact"))
    fact.overwrite(build_order_fact(OrderSources.from_parquet(spark, data_dir)))
    return fact.read()


def fact_with_legacy_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with payment lag equal to invoice lag, as in a migrated warehouse."""
    return build_order_fact(OrderSources.from_parquet(spark, data_dir), legacy_lag=True)


def fact_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the fact table as of the first run's business date."""
    sources = OrderSources.from_parquet(spark, data_dir)
    return _new_warehouse(spark).take_snapshot(sources, FIRST_RUN.date())


def catch_up_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every day from the first run through the final run and return the run log."""
    sources = OrderSources.from_parquet(spark, data_dir)
    return catch_up(sources, _new_warehouse(spark), FIRST_RUN.date(), FINAL_RUN.date())


def load_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new orders to the fact table twice: as of the first run, then from all source rows."""
    sources = OrderSources.from_parquet(spark, data_dir)
    fact = _new_warehouse(spark).fact
    fact.append_new_orders(sources.entered_by(FIRST_RUN))
    fact.append_new_orders(sources)
    return fact.read()


def sync_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first run's fact table and rebuild open orders from the full, corrected sources."""
    sources = OrderSources.from_parquet(spark, data_dir)
    fact = _new_warehouse(spark).fact
    fact.append_new_orders(sources.entered_by(FIRST_RUN))
    corrected = apply_order_changes(
        sources.orders, read_source(spark, data_dir, "order_changes")
    )
    fact.rebuild_open_orders(replace(sources, orders=corrected))
    return fact.read()


def repair_late_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late-arriving customers in the first run's fact table and flag the repaired rows."""
    sources = OrderSources.from_parquet(spark, data_dir)
    fact = _new_warehouse(spark).fact
    fact.append_new_orders(sources.entered_by(FIRST_RUN))
    before_df = materialize(fact.read())
    fact.repair_customers(sources.orders, sources.customers)
    return flag_repaired(before_df, fact.read())


def sink_delete_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a document table, then delete cancelled orders and those with a placeholder date."""
    orders, invoices, payments, changes = read_sources(
        spark, data_dir, "order_headers", "invoices", "payments", "order_changes"
    )
    documents = join_order_documents(orders, invoices, payments).select(
        "order_number",
        "invoice_number",
        "payment_number",
        date_key("order_date").alias("order_date_id"),
    )
    path = scratch_path(spark, "documents")
    table = Table(
        spark, path, documents.schema, ["order_number"], by_key_range("order_number")
    )
    table.append(documents)
    cancelled_orders = changes.where(col("op") == "delete")
    undated_orders = orders.where(col("order_date") == PLACEHOLDER_DATE)
    delete_by_keys(table, union_by_name([cancelled_orders, undated_orders]))
    return table.read()


def merge_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the order table in two batches and return the current orders."""
    orders, changes = read_sources(spark, data_dir, "order_headers", "order_changes")
    order_book = OrderBook(spark, scratch_path(spark, "orders"))
    order_book.add_orders(orders)
    for batch in split_by_entry_time(changes, FIRST_RUN):
        order_book.merge(batch)
    return order_book.read()
