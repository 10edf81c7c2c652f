"""Detection of orphaned, duplicate and late-arriving orders, lines, invoices and payments."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lit,
    struct,
    translate,
    trim,
    when,
    xxhash64,
)

from starloom.operators.concurrency import run_concurrently
from starloom.operators.frames import union_by_name
from starloom.operators.joins import skew_join, semi_join_keys
from starloom.sources.scratch import materialize


def find_orphan_documents(
    orders: DataFrame, lines: DataFrame, invoices: DataFrame, payments: DataFrame
) -> DataFrame:
    """Find orphaned foreign keys and suggest a parent key differing only in case or padding, if any."""
    order_references = union_by_name(
        [
            _select_references("order_lines", lines, "order_number"),
            _select_references("invoices", invoices, "order_number"),
        ]
    )
    invoice_references = _select_references("payments", payments, "invoice_number")
    return union_by_name(
        run_concurrently(
            orders.sparkSession,
            lambda: _find_orphans(
                order_references, orders.selectExpr("order_number AS number")
            ),
            lambda: _find_orphans(
                invoice_references, invoices.selectExpr("invoice_number AS number")
            ),
        )
    )


def find_duplicate_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Find orders with the same customer, date and lines as a previously entered order.

    Each order is fingerprinted by its line count and two independent sums of 64-bit line hashes.
    Sums ignore line order, account for repeated lines and are partially aggregated before the
    shuffle, so even the largest order's lines never need to be collected in one task.
    """
    fingerprints = lines.groupBy("order_number").agg(
        count("*").alias("line_count"),
        F.sum(_line_hash(seed=1)).alias("first_sum"),
        F.sum(_line_hash(seed=2)).alias("second_sum"),
    )
    valid_orders = orders.dropna(subset=["customer_id", "order_date"])
    fingerprinted = materialize(valid_orders.join(fingerprints, "order_number"))
    match_columns = [
        "customer_id",
        "order_date",
        "line_count",
        "first_sum",
        "second_sum",
    ]
    duplicate_keys = (
        fingerprinted.groupBy(*match_columns)
        .count()
        .where(col("count") > 1)
        .drop("count")
    )
    duplicates = semi_join_keys(fingerprinted, materialize(duplicate_keys))
    earliest_order = F.min(struct("entered_at", "order_number"))["order_number"]
    originals = duplicates.groupBy(*match_columns).agg(
        earliest_order.alias("original_number")
    )
    return (
        skew_join(duplicates, originals, match_columns)
        .where(col("order_number") != col("original_number"))
        .select(
            "order_number", "original_number", "customer_id", "order_date", "line_count"
        )
    )


def profile_entry_delays(
    orders: DataFrame, invoices: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return the distribution of days between business date and entry date for each table."""
    tables = {
        "order_headers": (orders, "order_date"),
        "invoices": (invoices, "invoice_date"),
        "payments": (payments, "payment_date"),
    }
    delays = union_by_name(
        df.where(col(date_column).isNotNull()).select(
            lit(name).alias("table_name"),
            datediff(col("entered_at").cast("date"), date_column).alias("delay_days"),
        )
        for name, (df, date_column) in tables.items()
    )
    window = Window.partitionBy("table_name")
    row_total = F.sum("row_count")
    return (
        delays.groupBy("table_name", "delay_days")
        .agg(count("*").alias("row_count"))
        .withColumn(
            "cumulative_share",
            row_total.over(window.orderBy("delay_days")) / row_total.over(window),
        )
    )


def _select_references(table_name: str, df: DataFrame, foreign_key: str) -> DataFrame:
    return df.select(
        lit(table_name).alias("table_name"), col(foreign_key).alias("number")
    )


def _find_orphans(references: DataFrame, parents: DataFrame) -> DataFrame:
    normalized_key = translate(trim("number"), ascii_uppercase, ascii_lowercase).alias(
        "loose"
    )
    orphans = materialize(
        references.groupBy("number", "table_name")
        .agg(count("*").alias("row_count"))
        .join(parents, "number", "left_anti")
        .select("*", normalized_key)
    )
    suggestions = (
        semi_join_keys(
            parents.select("number", normalized_key), orphans.select("loose").distinct()
        )
        .groupBy("loose")
        .agg(F.min("number").alias("suggested_number"))
    )
    status = (
        when(col("number").isNull(), "missing")
        .when(col("suggested_number").isNotNull(), "repairable")
        .otherwise("unknown")
    )
    return skew_join(orphans, suggestions, "loose", "left").select(
        "table_name",
        col("number").alias("typed_number"),
        "row_count",
        "suggested_number",
        status.alias("status"),
    )


def _line_hash(seed: int) -> Column:
    """Hash an order line, including null flags because Spark's hash functions skip nulls."""
    columns = [col(name) for name in ("product_id", "quantity", "usd_amount")]
    null_flags = [column.isNull() for column in columns]
    return xxhash64(lit(seed), *null_flags, *columns).cast("decimal(20,0)")
