"""Predefined reports that run on a directory of source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.periods import FIRST_BUSINESS_DAY, LAST_BUSINESS_DAY, PLACEHOLDER_DATE
from starloom.reports import customers, estimates, ledger, receivables, sales
from starloom.sources.operational import read_source, read_sources
from starloom.sources.scratch import scratch_path
from starloom.sources.table import save

_ORDER_TABLES = ("order_headers", "order_lines")
_DOCUMENT_TABLES = (*_ORDER_TABLES, "invoices", "payments")

_YEAR_END = date(2022, 12, 31)
_AUDIT_SEED = 2023


def order_to_cash_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly order count and value by order-to-cash stage."""
    return receivables.funnel(*read_sources(spark, data_dir, *_DOCUMENT_TABLES))


def lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact monthly percentiles of order-to-invoice and invoice-to-payment lag in days."""
    sources = read_sources(spark, data_dir, "order_headers", "invoices", "payments")
    return receivables.lag_percentiles(*sources)


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders with unpaid invoices at the end of 2022 by customer and aging bucket."""
    return receivables.aging(
        *read_sources(spark, data_dir, *_DOCUMENT_TABLES), as_of=_YEAR_END
    )


def build_receivables_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each invoice's open balance after partial payments and overpayments."""
    orders, *ledger_dfs = read_sources(
        spark, data_dir, "order_headers", *ledger.LEDGER_TABLES
    )
    entries = ledger.receivables_ledger(orders, ledger.invoice_balances(*ledger_dfs))
    return save(entries, scratch_path(spark, "ledger"))


def audit_order_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed orders whose ordered, invoiced and paid amounts do not reconcile."""
    orders, lines, *ledger_dfs = read_sources(
        spark, data_dir, *_ORDER_TABLES, *ledger.LEDGER_TABLES
    )
    return ledger.find_misbilled_orders(
        orders, lines, ledger.invoice_balances(*ledger_dfs)
    )


def open_order_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a daily snapshot of orders awaiting an invoice or a first payment."""
    sources = read_sources(spark, data_dir, *_DOCUMENT_TABLES)
    backlog = receivables.daily_backlog(*sources, FIRST_BUSINESS_DAY, LAST_BUSINESS_DAY)
    return save(backlog, scratch_path(spark, "backlog"))


def customer_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's charges, settlements and running balance."""
    return receivables.running_balances(
        *read_sources(spark, data_dir, *_DOCUMENT_TABLES)
    )


def days_sales_outstanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days sales outstanding (DSO) for each month."""
    sources = read_sources(spark, data_dir, *_DOCUMENT_TABLES)
    return receivables.sales_outstanding(
        *sources, FIRST_BUSINESS_DAY, LAST_BUSINESS_DAY
    )


def payment_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of invoices still unpaid by invoice year and days since invoicing."""
    sources = read_sources(spark, data_dir, "invoices", "payments")
    return receivables.survival_curve(*sources, observed_until=LAST_BUSINESS_DAY)


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's orders in sequence, with days between orders and lifetime value."""
    return customers.order_sequence(*read_sources(spark, data_dir, *_ORDER_TABLES))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer recency, frequency and monetary (RFM) scores as of the last business day."""
    return customers.rfm_scores(
        *read_sources(spark, data_dir, *_ORDER_TABLES), as_of=LAST_BUSINESS_DAY
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by monthly acquisition cohort, excluding orders with placeholder dates."""
    orders, lines = read_sources(spark, data_dir, *_ORDER_TABLES)
    return customers.cohort_retention(
        orders.where(col("order_date") != PLACEHOLDER_DATE), lines
    )


def sales_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity and amount sold per product."""
    return sales.sales_per_product(
        *read_sources(spark, data_dir, "order_lines", "products")
    )


def sales_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by month, quarter and year, with a grand total."""
    return sales.calendar_rollup(*read_sources(spark, data_dir, *_ORDER_TABLES))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per category with trailing 7-day, year-to-date and prior-year amounts."""
    return sales.daily_trend(*read_sources(spark, data_dir, *_ORDER_TABLES, "products"))


def top_products_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per category and month."""
    return sales.top_products(
        *read_sources(spark, data_dir, *_ORDER_TABLES, "products")
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative sales share: A (first 80%), B (next 15%) or C (the rest)."""
    return sales.abc_classes(read_source(spark, data_dir, "order_lines"))


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales, returns and ratings for every product."""
    sources = read_sources(spark, data_dir, "products", "order_lines", "reviews")
    return sales.product_scorecard(*sources)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per product and period from saved monthly sketches."""
    sketches = estimates.monthly_buyer_sketches(
        *read_sources(spark, data_dir, *_ORDER_TABLES)
    )
    return estimates.estimate_distinct_buyers(
        save(sketches, scratch_path(spark, "buyer-summaries"))
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per month and overall."""
    return estimates.order_value_quantiles(
        *read_sources(spark, data_dir, *_ORDER_TABLES)
    )


def sample_orders_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible stratified sample of 25 orders per month, with sampling weights."""
    return estimates.audit_sample(
        read_source(spark, data_dir, "order_headers"), _AUDIT_SEED
    )
