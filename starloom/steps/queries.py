"""Standalone queries for each scan, filter, join, aggregation and derived column of the daily load.

They share their code with the load, so they show its intermediate result at each step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    lit,
    month,
    quarter,
    year,
)

from starloom.functions import dates
from starloom.functions.measures import line_amount, zero_if_null, usd
from starloom.operators.conform import conform
from starloom.operators.frames import single_row_df, union_by_name
from starloom.operators.joins import left_join_children
from starloom.periods import FIRST_RUN, PLACEHOLDER_DATE
from starloom.plans.fact import (
    is_open_row,
    open_orders,
    build_order_fact,
    order_totals,
    with_order_value,
    with_known_customer,
)
from starloom.plans.stored_fact import orders_absent_from, orders_present_in
from starloom.plans.warehouse import Warehouse
from starloom.schemas import BIGINT, DATE, MONEY, STRING, schema_of
from starloom.sources.operational import (
    ORDER_TABLES,
    OrderSources,
    entered_by,
    read_source,
    read_sources,
)
from starloom.sources.scratch import scratch_path

_EXPORTED_LINE = schema_of(
    order_number=STRING,
    product_id=STRING,
    quantity=BIGINT,
    usd_amount=MONEY,
    entered_at=DATE,
)


def _run_day() -> Column:
    return dates.as_of_date(FIRST_RUN.date())


def _in_run_year(date_col: str) -> Column:
    return col(date_col).between(
        dates.year_start(_run_day()), dates.year_end(_run_day())
    )


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "order_headers").drop("entered_at")


def _select_per_order(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return read_source(spark, data_dir, "order_headers").select(
        "order_number", *aliased_columns
    )


def scan_key_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the order number column from invoices, including duplicates."""
    return read_source(spark, data_dir, "invoices").select("order_number")


def source_date_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate every date from the earliest to the latest order entry date, inclusive."""
    entry_date = col("entered_at").cast(DATE)
    date_range_df = read_source(spark, data_dir, "order_headers").agg(
        dates.date_range(F.min(entry_date), F.max(entry_date)).alias("days")
    )
    return date_range_df.select(explode("days").alias("date"))


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the customer dimension columns and rename them to match the fact table."""
    customers = read_source(spark, data_dir, "customers")
    return customers.select("id", "name").toDF("customer_id", "customer_name")


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order changes with a supported operation (update or delete)."""
    changes = read_source(spark, data_dir, "order_changes")
    supported_changes = changes.where(col("op").isin("update", "delete"))
    return supported_changes.select("change_id", "order_number", "op")


def filter_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out orders with the placeholder date. As in SQL, NOT IN also drops null dates."""
    return _orders(spark, data_dir).where(~col("order_date").isin(PLACEHOLDER_DATE))


def filter_open_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows that are still missing an invoice date or a payment date."""
    fact = build_order_fact(OrderSources.from_parquet(spark, data_dir))
    return fact.where(is_open_row()).select(
        "order_number",
        "invoice_number",
        "payment_number",
        "invoice_date_id",
        "payment_date_id",
    )


def filter_date_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders dated in the year of the first run, which its date dimension covers."""
    return _orders(spark, data_dir).where(_in_run_year("order_date"))


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the order lines to a target schema, matching columns by name."""
    return conform(read_source(spark, data_dir, "order_lines"), _EXPORTED_LINE)


def join_orders_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to their invoices."""
    invoices = read_source(spark, data_dir, "invoices").drop("entered_at")
    return left_join_children(_orders(spark, data_dir), invoices, "order_number")


def join_invoices_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join invoices to their payments."""
    invoices, payments = read_sources(spark, data_dir, "invoices", "payments")
    invoices = invoices.drop("entered_at")
    payments = payments.drop("entered_at")
    return left_join_children(invoices, payments, "invoice_number")


def join_orders_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its customer ID, set to null if no customer matches."""
    return with_known_customer(
        _orders(spark, data_dir), read_source(spark, data_dir, "customers")
    )


def join_orders_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to their order lines."""
    lines = read_source(spark, data_dir, "order_lines").drop("entered_at")
    return left_join_children(_orders(spark, data_dir), lines, "order_number")


def join_anti_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order numbers that are missing from the first run's fact table."""
    sources = OrderSources.from_parquet(spark, data_dir)
    initial_fact = build_order_fact(sources.entered_by(FIRST_RUN))
    return orders_absent_from(initial_fact, sources.orders).select("order_number")


def join_semi_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows for orders that are open in the first run's fact table."""
    sources = OrderSources.from_parquet(spark, data_dir)
    open_orders_df = open_orders(build_order_fact(sources.entered_by(FIRST_RUN)))
    return orders_present_in(open_orders_df, sources.orders).drop("entered_at")


def agg_fact_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals at the customer, order, invoice and payment grain, including null keys."""
    return build_order_fact(OrderSources.from_parquet(spark, data_dir)).select(
        "customer_id",
        "order_number",
        "invoice_number",
        "payment_number",
        "total_order_quantity",
        "total_order_usd_amount",
    )


def agg_order_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total quantity per order, or 0 for orders without lines."""
    orders, lines = read_sources(spark, data_dir, "order_headers", "order_lines")
    orders_with_totals = orders.join(order_totals(lines), "order_number", "left")
    return orders_with_totals.select(
        "order_number", zero_if_null("quantity").alias("quantity")
    )


def agg_order_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amount per order. Lines with a null quantity or price contribute 0."""
    orders, lines = read_sources(spark, data_dir, "order_headers", "order_lines")
    return with_order_value(orders, lines).select("order_number", "usd_amount")


def agg_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether any order is dated in the first run's year, and whether any is outside it."""
    orders = _orders(spark, data_dir)
    in_year = _in_run_year("order_date")
    return single_row_df(spark).select(
        orders.where(in_year).exists().alias("any_in_year"),
        orders.where(~in_year).exists().alias("any_outside_year"),
    )


def agg_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each source table as of the first run."""
    return union_by_name(
        read_source(spark, data_dir, name)
        .where(entered_by(FIRST_RUN))
        .select(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name in ORDER_TABLES
    )


def fn_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each order date to its yyyyMMdd date dimension key."""
    return _select_per_order(
        spark, data_dir, order_date_id=dates.date_key("order_date")
    )


def fn_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month (1 to 12) from each order date."""
    return _select_per_order(spark, data_dir, month=month("order_date"))


def fn_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the quarter (1 to 4) from each order date."""
    return _select_per_order(spark, data_dir, quarter_of_year=quarter("order_date"))


def fn_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the calendar year from each order date."""
    return _select_per_order(spark, data_dir, year=year("order_date"))


def fn_is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each order date falls on a Saturday or Sunday."""
    return _select_per_order(spark, data_dir, is_weekend=dates.is_weekend("order_date"))


def fn_as_of_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's age in days as of the first run date, not the system date."""
    age_days = datediff(_run_day(), "order_date")
    return _select_per_order(spark, data_dir, as_of=_run_day(), age_days=age_days)


def fn_year_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first day of the year for each order date."""
    return _select_per_order(spark, data_dir, year_start=dates.year_start("order_date"))


def fn_year_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last day of the year for each order date."""
    return _select_per_order(spark, data_dir, year_end=dates.year_end("order_date"))


def fn_temporal_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each order's date to a timestamp and its entry timestamp to a date."""
    ordered_at = dates.start_of_day("order_date")
    entered_on = col("entered_at").cast(DATE)
    return _select_per_order(
        spark, data_dir, ordered_at=ordered_at, entered_on=entered_on
    )


def fn_lag_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag from order date to entry, as the fact table defines it and in full days."""
    return _select_per_order(
        spark,
        data_dir,
        lag_days=dates.lag_days("order_date", col("entered_at").cast(DATE)),
        whole_days=dates.full_days_between(
            dates.start_of_day("order_date"), "entered_at"
        ),
    )


def fn_coalesce_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's quantity and price, coalescing nulls to 0."""
    return read_source(spark, data_dir, "order_lines").select(
        "order_number",
        zero_if_null("quantity").alias("quantity"),
        usd("usd_amount").alias("usd_amount"),
    )


def fn_line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's amount as quantity times unit price."""
    lines = read_source(spark, data_dir, "order_lines")
    amount = line_amount().cast(MONEY).alias("line_amount")
    return lines.select("order_number", "product_id", amount)


def fn_key_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each order's customer ID to a string, preserving nulls."""
    return _select_per_order(
        spark, data_dir, customer_key=col("customer_id").cast(STRING)
    )
