"""Distinct counts, percentiles and samples whose output size does not grow with row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    xxhash64,
)

from starloom.functions.dates import month_start
from starloom.operators.joins import skew_join
from starloom.operators.selection import top_per_group
from starloom.operators.sequences import RunningSum, Sequences
from starloom.plans.fact import with_order_value
from starloom.reports.sales import join_lines_to_orders
from starloom.sources.scratch import materialize

# 2^13 HyperLogLog registers: about 4 kB per sketch, with a standard error of 1.2%.
_LOG_REGISTERS = 13


def monthly_buyer_sketches(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the line count and a mergeable HyperLogLog sketch of buyers per product and month."""
    valid_orders = orders.dropna(subset=["customer_id", "order_date"])
    return (
        join_lines_to_orders(valid_orders, lines.where(col("product_id").isNotNull()))
        .groupBy("product_id", month_start("order_date").alias("month"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("customer_id", _LOG_REGISTERS).alias("buyers"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per product by month, year and overall from monthly sketches."""
    periods = _period_labels("month", "yyyy-MM", "yyyy")
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("product_id", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_customers"),
        )
    )


def order_value_quantiles(
    orders: DataFrame,
    lines: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute nearest-rank percentiles of order value per month and overall, without interpolation.

    Percentiles come from cumulative counts of the distinct values, computed in slices. Spark's
    quantile sketch uses floating point and would lose cent precision on large values.
    """
    order_values = with_order_value(
        orders.where(col("order_date").isNotNull()), lines
    ).select(
        explode(_period_labels("order_date", "yyyy-MM")).alias("period"), "usd_amount"
    )
    quantiles = _quantiles(order_values, percentiles)
    return quantiles.select("period", "percentile", "order_count", "approx_usd")


def audit_sample(orders: DataFrame, seed: int, per_month: int = 25) -> DataFrame:
    """Sample orders uniformly within each month, weighted to represent the whole month.

    Orders are selected by a hash of the seed and order number, so the sample is independent of row
    order and partitioning.
    """
    monthly_orders = orders.select(
        "order_number", month_start("order_date").alias("order_month"), "customer_id"
    )
    sample_hash = xxhash64(lit(seed).cast("long"), "order_number")
    sampled = top_per_group(
        monthly_orders,
        ["order_month"],
        [sample_hash, "order_number"],
        per_month,
        "_rank",
    )
    monthly_counts = monthly_orders.groupBy("order_month").agg(
        count("*").alias("month_orders")
    )
    order_count = col("month_orders")
    return skew_join(
        sampled.drop("_rank"), monthly_counts, "order_month", null_safe=True
    ).withColumn("weight", order_count / least(order_count, lit(per_month)))


def _quantiles(order_values: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    histogram = materialize(order_values.groupBy("period", "usd_amount").count())
    period_counts = histogram.groupBy("period").agg(F.sum("count").alias("order_count"))
    ordered = Sequences.of(histogram, ["period"], ["usd_amount"])
    return (
        skew_join(
            ordered.annotate(reached=RunningSum(col("count"))).rows(),
            period_counts,
            "period",
        )
        .withColumn("percentile", explode(lit(list(percentiles))))
        .where(col("reached") * 100 >= col("order_count") * col("percentile"))
        .groupBy("period", "percentile", "order_count")
        .agg(F.min("usd_amount").alias("approx_usd"))
    )


def _period_labels(date_column: str, *patterns: str) -> Column:
    return array(
        *[date_format(date_column, pattern) for pattern in patterns], lit("all")
    )
