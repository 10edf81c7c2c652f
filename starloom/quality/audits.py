"""Audits of the fact table against its sources and dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from starloom.functions.dates import date_from_key, month_start
from starloom.functions.measures import zero_if_null, total
from starloom.operators.conform import conform
from starloom.operators.frames import single_row_df, union_by_name
from starloom.plans.fact import is_open_row, build_order_fact, order_totals
from starloom.plans.stored_fact import StoredFact
from starloom.schemas import BIGINT, DEFAULT_MONEY_SCALE, DATE, money_type, schema_of
from starloom.sources.operational import OrderSources

_DATE_KEYS = ["order_date_id", "invoice_date_id", "payment_date_id"]


def drifted_orders(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return closed orders in `stored` whose row counts or totals differ in `rebuilt`."""
    closed = (
        _summarize_per_order(stored, "stored").where(~col("is_open")).drop("is_open")
    )
    comparison = closed.join(
        _summarize_per_order(rebuilt, "rebuilt"), "order_number", "left"
    ).select(
        "order_number",
        "stored_rows",
        zero_if_null("rebuilt_rows").alias("rebuilt_rows"),
        "stored_quantity",
        zero_if_null("rebuilt_quantity").alias("rebuilt_quantity"),
        "stored_amount",
        zero_if_null("rebuilt_amount").alias("rebuilt_amount"),
    )
    return comparison.where(
        (col("stored_rows") != col("rebuilt_rows"))
        | (col("stored_quantity") != col("rebuilt_quantity"))
        | (col("stored_amount") != col("rebuilt_amount"))
    )


def repair_drift(
    fact: StoredFact, sources: OrderSources, legacy_lag: bool = False
) -> int:
    """Rebuild the `drifted_orders` of the stored fact; return the number of rows written."""
    drifted = drifted_orders(fact.closed_rows(), build_order_fact(sources))
    return fact.rebuild_orders(drifted, sources, legacy_lag)


def reconcile_totals(
    fact: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    money_scale: int = DEFAULT_MONEY_SCALE,
) -> DataFrame:
    """Reconcile order line sales against a naive sum of the fact rows, per order month.

    A sum with more than `money_scale` decimal places fails the job rather than being rounded.
    """
    source_amounts = orders.join(order_totals(lines), "order_number", "left").select(
        "order_date", zero_if_null("usd_amount").alias("usd_amount")
    )
    fact_amounts = fact.select(
        date_from_key("order_date_id").alias("order_date"), "total_order_usd_amount"
    )
    monthly_totals = (
        union_by_name([source_amounts, fact_amounts])
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            count("usd_amount").alias("order_count"),
            count("total_order_usd_amount").alias("fact_rows"),
            total("usd_amount").alias("source_amount"),
            total("total_order_usd_amount").alias("fact_amount"),
            total(coalesce("total_order_usd_amount", -col("usd_amount"))).alias(
                "overcount"
            ),
        )
    )
    amount_types = dict.fromkeys(
        ["source_amount", "fact_amount", "overcount"], money_type(money_scale)
    )
    schema = schema_of(
        order_month=DATE, order_count=BIGINT, fact_rows=BIGINT, **amount_types
    )
    return conform(monthly_totals, schema)


def key_coverage(
    fact: DataFrame, dim_date: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Count the null, matched and dangling references for each foreign key of the fact table."""
    key_columns = [*_DATE_KEYS, "customer_id"]
    key = col("id").cast(BIGINT).alias("key")
    key_counts = (
        fact.unpivot([], key_columns, "column_name", "key")
        .groupBy("column_name", "key")
        .count()
    )
    dimension_keys = union_by_name(
        [
            dim_date.select(explode(lit(_DATE_KEYS)).alias("column_name"), key),
            dim_customer.select(lit("customer_id").alias("column_name"), key),
        ]
    )
    joined = key_counts.join(
        dimension_keys.distinct().withColumn("is_known", lit(True)),
        ["column_name", "key"],
        "left",
    )
    placeholder_rows = single_row_df(fact.sparkSession).select(
        explode(lit(key_columns)).alias("column_name")
    )
    row_count = col("count")
    is_dangling = col("key").isNotNull() & col("is_known").isNull()
    return (
        union_by_name([joined, placeholder_rows])
        .groupBy("column_name")
        .agg(
            total(when(col("key").isNull(), row_count)).alias("null_rows"),
            total(when(col("is_known"), row_count)).alias("matched_rows"),
            total(when(is_dangling, row_count)).alias("dangling_rows"),
            count_if(is_dangling).alias("dangling_keys"),
        )
    )


def _summarize_per_order(fact: DataFrame, prefix: str) -> DataFrame:
    return fact.groupBy("order_number").agg(
        count("*").alias(f"{prefix}_rows"),
        F.max("total_order_quantity").alias(f"{prefix}_quantity"),
        F.max("total_order_usd_amount").alias(f"{prefix}_amount"),
        bool_or(is_open_row()).alias("is_open"),
    )
