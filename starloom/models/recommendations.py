"""Recommendations of products that a customer has not yet purchased.

This is a mixture model: a customer chooses a category by preference, then a product by its
popularity in that category. Preference is the customer's share of order lines per category,
smoothed towards the global share when they have few purchases. A product's score is the resulting
probability that it is the customer's next order line.

Customers are never scored against the full catalogue. In a popularity ranking, a customer's top n
unpurchased products are within the first n + m, where m is the number they have purchased from that
ranking. Generating candidates to that depth from each of their categories' rankings, and from a
global ranking to cover the other categories, therefore yields the exact overall top n.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from starloom.operators.joins import skew_join
from starloom.operators.selection import top_per_group
from starloom.operators.sequences import RunningSum, Sequences
from starloom.sources.scratch import materialize

# Weight of the global prior, as a pseudo-count of order lines.
_PRIOR_LINES = 5


def recommend(purchases: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` highest-scoring unpurchased products for each customer.

    `purchases` has one row per order line, with `customer_id`, `product_id` and `category`.
    """
    key_cols = ["customer_id", "product_id"]
    purchased = materialize(
        purchases.groupBy(*key_cols, "category").agg(count("*").alias("lines"))
    )
    group_purchases = purchased.withColumn("shelf", explode(_ranking_groups()))

    is_global_group = col("shelf.is_general")
    line_count = col("lines")
    customer_line_count = F.max(line_count).over(Window.partitionBy("customer_id"))
    candidates = (
        group_purchases.groupBy("customer_id", "shelf")
        .agg(F.sum(line_count).alias("lines"), count("*").alias("products"))
        .withColumn("evidence", customer_line_count + _PRIOR_LINES)
        .withColumn("category_lines", when(is_global_group, 0).otherwise(line_count))
        .withColumn("place", explode(sequence(lit(1), col("products") + top_n)))
    )
    score = (
        col("category_lines") * col("shelf_share") + _PRIOR_LINES * col("overall_share")
    ) / col("evidence")
    scored = (
        skew_join(candidates, _rank_by_popularity(group_purchases), ["shelf", "place"])
        .groupBy(*key_cols)
        .agg(F.max(score).alias("score"))
        .join(purchased, key_cols, "left_anti")
    )
    order_by = [desc("score"), "product_id"]
    recommendations = top_per_group(scored, ["customer_id"], order_by, top_n, "pick_no")
    return recommendations.select("customer_id", "pick_no", "product_id", "score")


def _ranking_groups() -> Column:
    """Return a product's two ranking groups: its category and the global group."""
    category_group = struct(lit(False).alias("is_general"), "category")
    null_category = lit(None).cast("string").alias("category")
    return array(category_group, struct(lit(True).alias("is_general"), null_category))


def _rank_by_popularity(group_purchases: DataFrame) -> DataFrame:
    """Return each product's rank (`place`) per group, most purchased first, and share of lines."""
    line_count = col("lines")
    products = materialize(
        group_purchases.groupBy("shelf", "product_id")
        .agg(F.sum(line_count).alias("lines"))
        .withColumn("rarity", -line_count)
    )
    group_totals = products.groupBy("shelf").agg(F.sum(line_count).alias("shelf_lines"))
    total_line_count = (
        products.where("shelf.is_general").agg(F.sum(line_count)).scalar()
    )
    ranked = Sequences.of(products, ["shelf"], ["rarity", "product_id"]).annotate(
        place=RunningSum(lit(1))
    )
    return materialize(
        skew_join(ranked.rows(), group_totals, "shelf").select(
            "shelf",
            "place",
            "product_id",
            (line_count / col("shelf_lines")).alias("shelf_share"),
            (line_count / total_line_count).alias("overall_share"),
        )
    )
