"""Baskets built from order lines, in two layouts so that a large basket need not fit in one row."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
)

from starloom.operators.concurrency import run_concurrently
from starloom.operators.frames import union_by_name
from starloom.operators.joins import skew_join, anti_join_keys
from starloom.sources.scratch import materialize

# Orders with more lines than this are treated as large baskets.
MAX_SMALL_LINES = 64


@dataclass(frozen=True)
class Baskets:
    """`small` has one sorted `items` array per basket; `large` has one row per (`basket`, `item`)."""

    small: DataFrame
    large: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> Baskets:
        """Build baskets from order lines, skipping lines with a null order number or product id."""
        order_items = lines.select(
            "order_number", col("product_id").alias("item")
        ).dropna()
        large_orders = materialize(
            order_items.groupBy("order_number")
            .count()
            .where(col("count") > MAX_SMALL_LINES)
            .select("order_number", monotonically_increasing_id().alias("basket"))
        )
        small = (
            anti_join_keys(order_items, large_orders.select("order_number"))
            .groupBy("order_number")
            .agg(sort_array(collect_set("item")).alias("items"))
            .select("items")
        )
        large = (
            skew_join(order_items, large_orders, "order_number")
            .select("basket", "item")
            .distinct()
        )
        basket_dfs = run_concurrently(
            lines.sparkSession, lambda: materialize(small), lambda: materialize(large)
        )
        return cls(*basket_dfs)

    @cached_property
    def count(self) -> int:
        """The number of baskets."""
        return union_by_name(
            [self.small, self.large.select("basket").distinct()]
        ).count()

    def item_counts(self) -> DataFrame:
        """Return each `item` with the number of `baskets` that contain it."""
        basket_items = union_by_name(
            [self.small.select(explode("items").alias("item")), self.large]
        )
        return basket_items.groupBy("item").agg(F.count("*").alias("baskets"))

    def small_pairs(self) -> DataFrame:
        """Explode small baskets into item pairs (`a` < `b`). Aggregate them before any shuffle."""
        remaining_items = F.slice("items", col("position") + 2, size("items"))
        exploded = self.small.select(
            "items", posexplode("items").alias("position", "a")
        )
        return exploded.select("a", explode(remaining_items).alias("b"))


def compute_basket_sizes(basket_items: DataFrame) -> DataFrame:
    """Return the `size` of each `basket`, given one row per basket and item."""
    return basket_items.groupBy("basket").agg(F.count("*").alias("size"))
