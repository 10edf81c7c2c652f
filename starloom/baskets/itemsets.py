"""Mine frequent itemsets of any size, extending them one product at a time.

This is the level-wise Apriori search of Agrawal and Srikant, "Fast Algorithms for Mining
Association Rules" (1994). Only itemsets already known to be frequent are extended, which avoids
enumerating every subset of a blanket order.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from starloom.baskets.contents import Baskets
from starloom.baskets.pairs import find_frequent_pairs
from starloom.operators.frames import union_by_name
from starloom.operators.joins import skew_join, semi_join_keys
from starloom.sources.scratch import materialize


def find_frequent_itemsets(
    lines: DataFrame, min_support: Fraction = Fraction(1, 1000), min_orders: int = 5
) -> DataFrame:
    """Find all itemsets of two or more products that meet both `min_support` and `min_orders`."""
    baskets = Baskets.of(lines)
    min_count = max(min_orders, ceil(min_support * baskets.count))

    # An itemset is represented as a sorted `prefix` plus its largest `item`.
    itemsets = materialize(
        find_frequent_pairs(baskets, min_count).select(
            array("a").alias("prefix"), col("b").alias("item"), "shared"
        )
    )
    levels = [itemsets]
    projections = _build_initial_projections(baskets, itemsets)
    while not itemsets.isEmpty():
        projections = materialize(_extend_projections(projections, itemsets))
        itemsets = materialize(
            _count_extensions(projections).where(col("shared") >= min_count)
        )
        levels.append(itemsets)

    products = array_append("prefix", col("item"))
    return union_by_name(levels).select(
        array_join(products.cast("array<string>"), ",").alias("product_ids"),
        size(products).alias("set_size"),
        col("shared").alias("order_count"),
    )


def _build_initial_projections(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    """Convert baskets to item arrays, pruning large baskets to the items in frequent pairs."""
    pair_items = pairs.select(
        explode(array_append("prefix", col("item"))).alias("item")
    )
    large_baskets = _collect_frequent_items(
        semi_join_keys(baskets.large, pair_items.distinct()), "basket"
    )
    return (
        union_by_name([baskets.small, large_baskets])
        .where(size("items") > 2)
        .select(
            "items",
            lit(1).alias("copies"),
            array().cast("array<bigint>").alias("prefix"),
        )
    )


def _collect_frequent_items(frequent_items: DataFrame, group_col: str) -> DataFrame:
    """Collect the frequent items of each group into a sorted array.

    At most (mean basket size / minimum support) items can be frequent, which bounds the array size.
    """
    return frequent_items.groupBy(group_col).agg(
        sort_array(collect_list("item")).alias("items")
    )


def _expand_prefixes(projections: DataFrame) -> DataFrame:
    """Emit one row per item, appending it to `prefix` and keeping only the `items` after it."""
    return projections.select(
        "*", posexplode("items").alias("position", "item")
    ).select(
        array_append("prefix", col("item")).alias("prefix"),
        F.slice("items", col("position") + 2, size("items")).alias("items"),
        "copies",
    )


def _extend_projections(projections: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Project baskets onto each prefix in `itemsets`, keeping items that complete a frequent set."""
    extensions = _collect_frequent_items(itemsets, "prefix").withColumnRenamed(
        "items", "frequent"
    )
    candidates = _expand_prefixes(projections).where(size("items") > 1)
    return (
        skew_join(candidates, extensions, "prefix")
        .select("prefix", array_intersect("frequent", "items").alias("items"), "copies")
        .where(size("items") > 1)
        .groupBy("prefix", sort_array("items").alias("items"))
        .agg(F.sum("copies").alias("copies"))
    )


def _count_extensions(projections: DataFrame) -> DataFrame:
    return (
        _expand_prefixes(projections)
        .select("prefix", explode("items").alias("item"), "copies")
        .groupBy("prefix", "item")
        .agg(F.sum("copies").alias("shared"))
    )
