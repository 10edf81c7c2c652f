"""Pre-load validation rules for the operational tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from starloom.functions.measures import zero_if_null
from starloom.operators.concurrency import run_concurrently
from starloom.operators.conform import check_schema
from starloom.operators.frames import union_by_name
from starloom.operators.joins import lookup_join, skew_join
from starloom.schemas import BIGINT, SOURCE_SCHEMAS
from starloom.sources.table import save

CHECKED_TABLES = (
    "customers",
    "products",
    "order_headers",
    "order_lines",
    "invoices",
    "payments",
)


@dataclass(frozen=True)
class _ValidationResult:
    """A table's rows and, for each rule, an expression giving the failure count per row."""

    name: str
    rows: DataFrame
    failures: Mapping[str, Column]


def validate(tables: Mapping[str, DataFrame], location: str) -> DataFrame:
    """Validate the `CHECKED_TABLES` and return the number of rows that fail each rule.

    Raises `SchemaMismatch` for incorrect columns or types. Under `location`, writes the counts to
    `source_report` and each failing row as JSON to `source_quarantine`, once per failed rule.
    """
    for name in CHECKED_TABLES:
        check_schema(tables[name], SOURCE_SCHEMAS[name], name)
    customers, products, orders, lines, invoices, payments = map(
        tables.get, CHECKED_TABLES
    )
    checks = run_concurrently(
        orders.sparkSession,
        lambda: _check_customers(customers),
        lambda: _check_orders(orders, customers),
        lambda: _check_lines(lines, orders, products),
        lambda: _check_documents("invoices", invoices, "invoice", orders, "order"),
        lambda: _check_documents("payments", payments, "payment", invoices, "invoice"),
    )
    quarantine = save(
        union_by_name(map(_failing_rows, checks)), f"{location}/source_quarantine"
    )

    failure_counts = quarantine.groupBy("table_name", "rule_name").agg(
        F.sum("copies").alias("failed_rows")
    )
    rules = union_by_name(
        _rules_with_row_count(check, tables[check.name]) for check in checks
    )
    report = rules.join(failure_counts, ["table_name", "rule_name"], "left").select(
        "table_name",
        "rule_name",
        zero_if_null("failed_rows").alias("failed_rows"),
        "total_rows",
    )
    return save(report, f"{location}/source_report")


def _check_customers(customers: DataFrame) -> _ValidationResult:
    """Flag null and duplicate IDs. The latest row per ID, which dimension loads keep, passes."""
    sort_key = struct("entered_at", "name")
    record_counts = customers.groupBy("id", "name", "entered_at").count()
    latest_records = customers.groupBy("id").agg(F.max(sort_key).alias("_winner"))
    has_id = col("id").isNotNull()
    row_count = col("count")
    failures = {
        "null_id": when(~has_id, row_count),
        "repeated_id": when(
            has_id, row_count - (sort_key == col("_winner")).cast(BIGINT)
        ),
    }
    return _ValidationResult(
        "customers", skew_join(record_counts, latest_records, "id", "left"), failures
    )


def _check_orders(orders: DataFrame, customers: DataFrame) -> _ValidationResult:
    customer_ids = customers.select(col("id").alias("customer_id")).distinct()
    failures = {
        "null_date": col("order_date").isNull(),
        "unknown_customer": _is_orphan("customer_id"),
    }
    return _ValidationResult(
        "order_headers",
        _with_parent_flag(orders, customer_ids, "customer_id"),
        failures,
    )


def _check_lines(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> _ValidationResult:
    flagged = _with_parent_flag(
        lines, products.select(col("id").alias("product_id")), "product_id"
    )
    flagged = _with_parent_flag(flagged, orders.select("order_number"), "order_number")
    failures = {
        "unknown_order": _is_orphan("order_number"),
        "unknown_product": _is_orphan("product_id"),
        "null_measure": col("quantity").isNull() | col("usd_amount").isNull(),
    }
    return _ValidationResult("order_lines", flagged, failures)


def _check_documents(
    table_name: str,
    documents: DataFrame,
    document_type: str,
    parents: DataFrame,
    parent_type: str,
) -> _ValidationResult:
    foreign_key = f"{parent_type}_number"
    parent_date = col(f"{parent_type}_date")
    document_date = col(f"{document_type}_date")
    failures = {
        "null_date": document_date.isNull(),
        f"unknown_{parent_type}": _is_orphan(foreign_key),
        f"before_{parent_type}": document_date < parent_date,
    }
    flagged = _with_parent_flag(
        documents, parents.select(foreign_key, parent_date), foreign_key
    )
    return _ValidationResult(table_name, flagged, failures)


def _with_parent_flag(df: DataFrame, parents: DataFrame, foreign_key: str) -> DataFrame:
    flagged_parents = parents.withColumn(f"_found_{foreign_key}", lit(True))
    return lookup_join(df, flagged_parents, foreign_key, "left")


def _is_orphan(foreign_key: str) -> Column:
    return col(f"_found_{foreign_key}").isNull()


def _failing_rows(check: _ValidationResult) -> DataFrame:
    counts = {
        rule: zero_if_null(failure.cast(BIGINT))
        for rule, failure in check.failures.items()
    }
    rule_results = [
        struct(lit(rule).alias("rule_name"), count.alias("copies"))
        for rule, count in counts.items()
    ]
    columns = SOURCE_SCHEMAS[check.name].names
    row_json = to_json(
        struct(*columns), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    )
    return (
        check.rows.where(greatest(*counts.values()) > 0)
        .select(*columns, inline(array(*rule_results)))
        .where(col("copies") > 0)
        .select(
            lit(check.name).alias("table_name"),
            "rule_name",
            row_json.alias("row"),
            "copies",
        )
    )


def _rules_with_row_count(check: _ValidationResult, df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").alias("total_rows")).select(
        lit(check.name).alias("table_name"),
        explode(lit(list(check.failures))).alias("rule_name"),
        "total_rows",
    )
