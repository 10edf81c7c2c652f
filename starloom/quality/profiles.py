"""Source column profiling and order line outlier detection."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from starloom.functions.measures import zero_if_null, total
from starloom.operators.frames import union_by_name
from starloom.operators.joins import lookup_join, skew_join
from starloom.operators.sequences import RunningSum, Sequences
from starloom.sources.scratch import materialize


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, distinct and top-value counts for each column of each non-empty table.

    `top_value_rows` is the frequency of the most common non-null value: 1 indicates a candidate
    key, while a large share of the rows indicates skew.
    """
    unpivoted = union_by_name(
        df.select([col(column).cast("string") for column in df.columns])
        .withColumn("table_name", lit(name))
        .unpivot("table_name", df.columns, "column_name", "value")
        for name, df in tables.items()
    )
    is_null = col("value").isNull()
    frequency = col("count")
    return (
        unpivoted.groupBy("table_name", "column_name", "value")
        .count()
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            total(when(is_null, frequency)).alias("null_rows"),
            count("value").alias("distinct_values"),
            zero_if_null(F.max(when(~is_null, frequency))).alias("top_value_rows"),
        )
    )


def find_suspect_lines(lines: DataFrame, factor: int = 50) -> DataFrame:
    """Find lines with likely data entry errors that distort their order's totals.

    `reason` is "large_quantity" if the quantity sold or returned is at least `factor` times the
    product's median (`usual_quantity`), or otherwise "zero_price" if the amount is zero.
    """
    abs_quantity = F.abs(col("quantity").cast("long"))
    median = col("usual_quantity").cast("long")
    is_large = abs_quantity >= factor * median
    reason = when(is_large, "large_quantity").when(col("usd_amount") == 0, "zero_price")
    return (
        lookup_join(
            lines.drop("entered_at"), _median_quantities(lines), "product_id", "left"
        )
        .withColumn("reason", reason)
        .where(col("reason").isNotNull())
    )


def _median_quantities(lines: DataFrame) -> DataFrame:
    """Compute the exact lower median of each product's positive quantities from a histogram."""
    sales_lines = lines.where(col("product_id").isNotNull() & (col("quantity") > 0))
    histogram = materialize(sales_lines.groupBy("product_id", "quantity").count())
    line_counts = histogram.groupBy("product_id").agg(F.sum("count").alias("size"))
    ordered = Sequences.of(histogram, ["product_id"], ["quantity"])
    cumulative = ordered.annotate(reached=RunningSum(col("count"))).rows()
    return materialize(
        skew_join(
            cumulative,
            line_counts,
            "product_id",
            where=col("reached") * 2 >= col("size"),
        )
        .groupBy("product_id")
        .agg(F.min("quantity").alias("usual_quantity"))
    )
