"""Backfill any number of missed daily runs in a single pass.

A series of daily runs gives a different result from one late run, because an order is frozen by the
first run that finds it closed. Instead of replaying each day, this job assigns every source row to
the first run in which it is visible, tracks each order's cumulative counts to find the run that
closes it, and then builds the order once, as of that run.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    row_number,
    unix_date,
    when,
)

from starloom.functions.dates import first_effective_date
from starloom.functions.measures import zero_if_null, total
from starloom.operators.concurrency import run_concurrently
from starloom.operators.frames import date_series, union_by_name
from starloom.operators.joins import lookup_join
from starloom.operators.selection import latest_per_key
from starloom.plans.daily import last_run, run_mark
from starloom.plans.dimensions import calendar_years
from starloom.plans.fact import assemble_fact, order_totals
from starloom.plans.stored_fact import StoredFact
from starloom.plans.warehouse import Warehouse
from starloom.sources.loads import append_new_rows
from starloom.sources.operational import OrderSources
from starloom.sources.scratch import materialize

DAILY_RUN_TIME = time(7)

_COUNTERS = ("headers", "invoices", "paid_invoices", "payments", "undated")


@dataclass(frozen=True)
class _RunSchedule:
    """The runs to backfill: one per day, at the same time of day."""

    first: date
    last: date
    at: time

    @property
    def end(self) -> datetime:
        return datetime.combine(self.last, self.at)

    def first_to_see(self) -> Column:
        """Return `run_date`, the date of the first scheduled run in which the row is visible."""
        run_time_offset = datetime.combine(date.min, self.at) - datetime.min
        effective_date = first_effective_date(col("entered_at") - lit(run_time_offset))
        return greatest(effective_date, lit(self.first)).alias("run_date")


def catch_up(
    sources: OrderSources,
    warehouse: Warehouse,
    start_date: date,
    end_date: date,
    run_time: time = DAILY_RUN_TIME,
    legacy_lag: bool = False,
) -> DataFrame:
    """Backfill the star schema from `start_date` through `end_date` and return the run log.

    The result matches running the load daily. Dates that have already run are skipped. The fact
    table is written last, together with the last run's timestamp, so repeating an interrupted call
    resumes the backfill without duplicating run log entries.
    """
    watermark = last_run(warehouse)
    if watermark is not None:
        next_date = (
            watermark.date()
            if watermark.time() < run_time
            else watermark.date() + timedelta(days=1)
        )
        start_date = max(start_date, next_date)
    if start_date > end_date:
        return warehouse.run_log.read()

    schedule = _RunSchedule(start_date, end_date, run_time)
    visible_sources = sources.entered_by(schedule.end)
    fact = warehouse.fact
    with visible_sources.narrowed_to(
        _pending_orders(fact, visible_sources.orders)
    ) as pending:
        state_changes, closed_row_count, _ = run_concurrently(
            warehouse.spark,
            lambda: materialize(
                _order_state_changes(_arrivals_per_run(pending, schedule))
            ),
            fact.closed_rows().count,
            lambda: _load_dimensions(visible_sources.customers, warehouse, schedule),
        )
        fact_df, _ = run_concurrently(
            warehouse.spark,
            lambda: _build_final_fact(pending, state_changes, schedule, legacy_lag),
            lambda: warehouse.run_log.upsert(
                _build_run_log(state_changes, closed_row_count, schedule)
            ),
        )
        fact.replace_open_orders(fact_df, run_mark(schedule.end))
    return warehouse.run_log.read()


def _pending_orders(fact: StoredFact, orders: DataFrame) -> DataFrame:
    """Return the orders to backfill, with `is_new` set for those not yet in the fact table."""
    existing = (
        fact.open_rows()
        .select("order_number")
        .distinct()
        .withColumn("is_new", lit(False))
    )
    return (
        fact.pending(orders)
        .join(existing, "order_number", "left")
        .fillna({"is_new": True})
    )


def _load_dimensions(
    customers: DataFrame, warehouse: Warehouse, schedule: _RunSchedule
) -> None:
    """Append new customers and dates. Customers keep the name as of the first run with their id."""
    run_priority = -unix_date(schedule.first_to_see())
    valid_customers = customers.where(col("id").isNotNull())
    first_seen = latest_per_key(
        valid_customers, ["id"], [run_priority, "entered_at", "name"]
    )
    append_new_rows(warehouse.dim_customer, first_seen)
    calendar_df = calendar_years(
        date_series(warehouse.spark, schedule.first, schedule.last)
    )
    append_new_rows(warehouse.dim_date, calendar_df, on=["year"])


def _arrivals_per_run(sources: OrderSources, schedule: _RunSchedule) -> DataFrame:
    """Count the newly visible headers, invoices and payments per order and run."""
    run_date = schedule.first_to_see()
    headers = sources.orders.select(
        "order_number", run_date, lit(1).alias("headers"), "is_new"
    )
    invoices = sources.invoices.select(
        "order_number",
        run_date,
        lit(1).alias("invoices"),
        col("invoice_date").isNull().cast("int").alias("undated"),
    )
    is_first_payment = col("paid_on") == F.min("paid_on").over(
        Window.partitionBy("invoice_number")
    )
    payments = (
        sources.payments.groupBy("invoice_number", run_date.alias("paid_on"))
        .agg(
            count("*").alias("payments"),
            count_if(col("payment_date").isNull()).alias("undated"),
        )
        .withColumn("paid_invoices", is_first_payment.cast("int"))
        .join(sources.invoices, "invoice_number")
        .withColumn("run_date", greatest("paid_on", run_date))
        .select("order_number", "run_date", "payments", "paid_invoices", "undated")
    )
    return (
        union_by_name([headers, invoices, payments])
        .groupBy("order_number", "run_date")
        .agg(
            *[total(name).alias(name) for name in _COUNTERS],
            bool_or("is_new").alias("is_new"),
        )
    )


def _order_state_changes(arrivals: DataFrame) -> DataFrame:
    """Return one row per order and run that changes it, up to and including the closing run.

    `closed_on` is null for orders that remain open. Window partitions hold at most one row per run.
    """
    order_window = Window.partitionBy("order_number")
    run_window = order_window.orderBy("run_date")
    invoice_count = col("invoices")
    paid_count = col("paid_invoices")
    is_closed = (
        (invoice_count > 0) & (paid_count == invoice_count) & (col("undated") == 0)
    )
    row_count = greatest(invoice_count, lit(1)) + col("payments") - paid_count
    return (
        arrivals.withColumns({name: F.sum(name).over(run_window) for name in _COUNTERS})
        .where(col("headers") > 0)
        .select(
            "order_number",
            "run_date",
            "is_new",
            (row_number().over(run_window) == 1).alias("is_first_step"),
            (row_count - zero_if_null(lag(row_count).over(run_window))).alias(
                "added_rows"
            ),
            F.min(when(is_closed, col("run_date")))
            .over(order_window)
            .alias("closed_on"),
        )
        .where(col("closed_on").isNull() | (col("run_date") <= col("closed_on")))
    )


def _build_run_log(
    state_changes: DataFrame, closed_row_count: int, schedule: _RunSchedule
) -> DataFrame:
    daily_counts = state_changes.groupBy("run_date").agg(
        count_if("is_new").alias("new_orders"),
        count_if("is_first_step").alias("started"),
        count_if(col("run_date") == col("closed_on")).alias("closed_orders"),
        F.sum("added_rows").alias("added_rows"),
    )
    run_dates = date_series(
        state_changes.sparkSession, schedule.first, schedule.last, "run_date"
    )
    # An unpartitioned window is safe here because there is only one row per run.
    window = Window.orderBy("run_date")
    return (
        run_dates.join(daily_counts, "run_date", "left")
        .fillna(0)
        .select(
            "run_date",
            "new_orders",
            "closed_orders",
            F.sum(col("started") - col("closed_orders"))
            .over(window)
            .alias("open_orders"),
            (F.sum("added_rows").over(window) + closed_row_count).alias("fact_rows"),
        )
    )


def _build_final_fact(
    sources: OrderSources,
    state_changes: DataFrame,
    schedule: _RunSchedule,
    legacy_lag: bool,
) -> DataFrame:
    """Build each order's fact rows as of its closing run, or the last run if it is still open."""
    run_date = schedule.first_to_see()
    as_of_date = col("built_on")
    cutoffs = state_changes.where("is_first_step").select(
        "order_number", coalesce("closed_on", lit(schedule.last)).alias("built_on")
    )
    customers = sources.customers.groupBy(col("id").alias("customer_id")).agg(
        F.min(run_date).alias("known_on")
    )
    orders = lookup_join(sources.orders, customers, "customer_id", "left").join(
        cutoffs, "order_number"
    )
    known_customer_id = when(col("known_on") <= as_of_date, col("customer_id"))
    totals = (
        order_totals(sources.lines, run_date)
        .join(cutoffs, "order_number")
        .where(col("run_date") <= as_of_date)
        .groupBy("order_number")
        .agg(
            F.sum("quantity").alias("quantity"), F.sum("usd_amount").alias("usd_amount")
        )
    )
    invoices = materialize(
        lookup_join(
            sources.invoices, cutoffs, "order_number", where=run_date <= as_of_date
        )
    )
    payments = lookup_join(
        sources.payments,
        invoices.select("invoice_number", "built_on"),
        "invoice_number",
        "left_semi",
        where=run_date <= as_of_date,
    )
    return assemble_fact(
        orders.withColumn("customer_id", known_customer_id),
        totals,
        invoices,
        payments,
        legacy_lag,
    )
