"""Entry points that run the data quality checks on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.frames import date_series
from starloom.periods import FIRST_RUN
from starloom.plans.fact import build_order_fact
from starloom.plans.stored_fact import StoredFact
from starloom.quality import audits, customers, documents, profiles
from starloom.quality.validation import CHECKED_TABLES, validate
from starloom.sources.operational import (
    OrderSources,
    read_raw,
    read_source,
    read_sources,
)
from starloom.sources.scratch import scratch_path


def validate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each validation rule in each operational table."""
    tables = {name: read_raw(spark, data_dir, name) for name in CHECKED_TABLES}
    return validate(tables, scratch_path(spark, "validation"))


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, distinct and top-value counts for every column of the operational tables."""
    tables = {name: read_source(spark, data_dir, name) for name in CHECKED_TABLES}
    return profiles.profile_columns(tables)


def suspect_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines with at least 50 times their product's median quantity, or with a zero price."""
    return profiles.find_suspect_lines(read_source(spark, data_dir, "order_lines"))


def match_orphan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys, suggesting a parent where only case or padding differs."""
    return documents.find_orphan_documents(
        *read_sources(
            spark, data_dir, "order_headers", "order_lines", "invoices", "payments"
        )
    )


def duplicate_order_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate orders entered under a different order number."""
    sources = read_sources(spark, data_dir, "order_headers", "order_lines")
    return documents.find_duplicate_orders(*sources)


def late_entry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the days between business date and entry for orders, invoices and payments."""
    sources = read_sources(spark, data_dir, "order_headers", "invoices", "payments")
    return documents.profile_entry_delays(*sources)


def fact_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders closed as of the first run that no longer match the sources."""
    sources = OrderSources.from_parquet(spark, data_dir)
    return audits.drifted_orders(
        build_order_fact(sources.entered_by(FIRST_RUN)), build_order_fact(sources)
    )


def repair_drifted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first run's fact table, rebuild its drifted orders and return it with `is_open`."""
    sources = OrderSources.from_parquet(spark, data_dir)
    fact = StoredFact(spark, scratch_path(spark, "fact"))
    fact.append_new_orders(sources.entered_by(FIRST_RUN))
    audits.repair_drift(fact, sources)
    return fact.table.read()


def reconcile_fact_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much a naive sum over the fact table overcounts each month's sales."""
    sources = OrderSources.from_parquet(spark, data_dir)
    return audits.reconcile_totals(
        build_order_fact(sources), sources.orders, sources.lines
    )


def resolve_merged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's surviving account after all merges."""
    return customers.resolve_surviving_accounts(
        read_source(spark, data_dir, "customer_changes")
    )


def customer_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs that likely refer to the same business."""
    sources = read_sources(spark, data_dir, "customers", "customer_changes")
    return customers.find_duplicate_groups(*sources)
