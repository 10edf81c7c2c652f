"""Customer ordering behavior over time. Orders may be heavily skewed toward one walk-in account."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, floor, lit, months_between, when

from starloom.functions.dates import month_start
from starloom.functions.measures import total_usd, usd
from starloom.operators.joins import skew_join
from starloom.operators.sequences import Lag, RunningSum, Sequences
from starloom.plans.fact import with_order_value
from starloom.sources.scratch import materialize


def order_sequence(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Number each customer's orders by date, adding days since the last order and cumulative spend."""
    order_values = with_order_value(
        orders.dropna(subset=["customer_id", "order_date"]), lines
    )
    numbered = Sequences.of(
        order_values, ["customer_id"], ["order_date", "order_number"]
    ).annotate(
        order_no=RunningSum(lit(1)),
        previous_date=Lag(col("order_date")),
        lifetime_usd=RunningSum(col("usd_amount")),
    )
    return numbered.rows().select(
        "order_number",
        "customer_id",
        "order_date",
        "order_no",
        datediff("order_date", "previous_date").alias("days_since_previous"),
        "usd_amount",
        usd("lifetime_usd").alias("lifetime_usd"),
    )


def rfm_scores(orders: DataFrame, lines: DataFrame, as_of: date) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to 5 by the share of customers ranked lower.

    Ties get equal scores. Ranks come from cumulative counts per distinct value, computed in slices
    so that no single task sorts all customers.
    """
    eligible_orders = orders.where(
        col("customer_id").isNotNull() & (col("order_date") <= as_of)
    )
    customers = materialize(
        with_order_value(eligible_orders, lines)
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
            count("*").alias("order_count"),
            total_usd("usd_amount").alias("usd_amount"),
        )
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("order_count"),
        "m_score": col("usd_amount"),
    }
    decimal_metrics = [usd(metric).alias(name) for name, metric in metrics.items()]
    unpivoted = customers.unpivot(customers.columns, decimal_metrics, "kind", "merit")
    histogram = unpivoted.groupBy("kind", "merit").agg(count("*").alias("tied"))
    cumulative = Sequences.of(histogram, ["kind"], ["merit"]).annotate(
        reached=RunningSum(col("tied"))
    )
    count_below = col("reached") - col("tied")
    scores = cumulative.rows().select(
        "kind", "merit", _quintile(count_below, customers).alias("score")
    )
    return (
        skew_join(unpivoted, scores, ["kind", "merit"])
        .groupBy(*customers.columns)
        .agg(
            *[
                F.max(when(col("kind") == name, col("score"))).alias(name)
                for name in metrics
            ]
        )
    )


def cohort_retention(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute monthly retention and sales for customer cohorts defined by first order month."""
    monthly_activity = (
        with_order_value(orders.dropna(subset=["customer_id", "order_date"]), lines)
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum("usd_amount").alias("usd_amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = months_between("month", "cohort_month").cast("int")
    cohorts = monthly_activity.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(
        count("*").alias("active_customers"),
        total_usd("usd_amount").alias("usd_amount"),
    )
    # Every member is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "usd_amount",
    )


def _quintile(count_below: Column, population: DataFrame) -> Column:
    population_size = population.agg(count("*")).scalar()
    return (floor(5 * count_below / population_size) + 1).cast("int")
