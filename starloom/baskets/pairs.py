"""Count co-occurrences of product pairs across baskets.

A basket of k products yields about k^2/2 pairs, so blanket orders are expensive. These steps keep
the counts exact while bounding the cost of large baskets:

- Products too infrequent to be in a qualifying pair are pruned from them first.
- The largest baskets are never expanded into pairs. A pair that needs m baskets must occur outside
  any m - 1 of them, so those are only used as a lookup for candidate pairs found elsewhere.
- Dense baskets, which cover much of the catalogue, are packed 64 at a time into one bitmask per
  product. One bitwise AND of two masks then counts a pair across all 64.
- Each pack or single basket is split into tiles that are distributed across the cluster.

Pairs are partially aggregated in the task that generates them, so only counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    when,
)

from starloom.baskets.contents import Baskets, compute_basket_sizes
from starloom.operators.frames import union_by_name
from starloom.operators.joins import skew_join, semi_join_keys, anti_join_keys
from starloom.operators.sizes import get_shuffle_partitions
from starloom.sources.scratch import materialize

# Approximate number of products per tile.
TILE_SIZE = 64

# Maximum number of baskets looked up instead of paired; each adds an entry to its products' rows.
MAX_LOOKUP_ITEMS = 16


def compute_copurchase_lift(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Compute the lift of product pairs that co-occur in at least `min_orders` orders."""
    baskets = Baskets.of(lines)
    marginal_product = col("baskets_a").cast("double") * col("baskets_b")
    return find_frequent_pairs(baskets, min_orders).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        col("shared").alias("pair_orders"),
        col("baskets_a").alias("orders_a"),
        col("baskets_b").alias("orders_b"),
        (col("shared") * float(baskets.count) / marginal_product).alias("lift"),
    )


def find_frequent_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Find item pairs (`a` < `b`) that co-occur in at least `min_baskets` baskets.

    `shared` is the pair's basket count; `baskets_a` and `baskets_b` are the counts of each item.
    """
    frequent_items = materialize(
        baskets.item_counts().where(col("baskets") >= min_baskets)
    )
    large_baskets = semi_join_keys(baskets.large, frequent_items.select("item"))
    sorted_sizes = compute_basket_sizes(large_baskets).sortWithinPartitions(
        "size", "basket"
    )
    sizes = materialize(sorted_sizes.withColumn("slot", monotonically_increasing_id()))

    lookup_count = min(max(min_baskets - 1, 0), MAX_LOOKUP_ITEMS)
    lookup_baskets = (
        sizes.orderBy(desc("size"), "basket").limit(lookup_count).select("basket")
    )
    tiles = _build_bitmap_tiles(
        skew_join(large_baskets, anti_join_keys(sizes, lookup_baskets), "basket"),
        frequent_items.count(),
    )
    pairs = (
        union_by_name(
            [
                baskets.small_pairs().withColumn("shared", lit(1)),
                _count_tile_pairs(tiles),
            ]
        )
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
    )

    baskets_by_item = (
        semi_join_keys(large_baskets, lookup_baskets)
        .groupBy("item")
        .agg(collect_list("basket").alias("in"))
    )
    frequent_items = frequent_items.join(baskets_by_item, "item", "left")
    for side in ("a", "b"):
        pairs = skew_join(
            pairs, frequent_items.toDF(side, f"baskets_{side}", f"in_{side}"), side
        )
    lookup_matches = F.size(coalesce(array_intersect("in_a", "in_b"), array()))
    return pairs.select(
        "a",
        "b",
        (col("shared") + lookup_matches).alias("shared"),
        "baskets_a",
        "baskets_b",
    ).where(col("shared") >= min_baskets)


def _build_bitmap_tiles(basket_items: DataFrame, item_count: int) -> DataFrame:
    """Build one row per `pack` and `tile`, with `entries` holding each item and its basket `mask`.

    A full pack has at most as many pairs as 64 baskets that each contain an eighth of all items, so
    smaller baskets are not packed together. Baskets of similar size have adjacent slots.
    """
    size, slot = col("size"), col("slot")
    is_dense = size * 8 >= item_count
    pack_id = when(is_dense, shiftright(slot, 6)).otherwise(-1 - slot)
    tile_count = ceil(when(is_dense, item_count).otherwise(size) / TILE_SIZE)
    return (
        basket_items.groupBy(
            pack_id.alias("pack"), tile_count.alias("tile_count"), "item"
        )
        .agg(bit_or(expr("shiftleft(1L, int(slot % 64))")).alias("mask"))
        .groupBy("pack", "tile_count", pmod(F.hash("item"), "tile_count").alias("tile"))
        .agg(collect_list(struct("item", "mask")).alias("entries"))
    )


def _count_tile_pairs(tiles: DataFrame) -> DataFrame:
    """Count co-occurrences (`a` < `b`) per pack by joining each tile to itself and later tiles."""
    replicated_tiles = tiles.selectExpr(
        "pack",
        "tile AS other_tile",
        "entries AS others",
        "explode(sequence(tile, tile_count - 1)) AS tile",
    )
    # Tile pairs are small but compute-heavy, so AQE must not coalesce their partitions.
    return (
        skew_join(replicated_tiles, tiles, ["pack", "tile"])
        .repartition(get_shuffle_partitions(tiles), "pack", "tile", "other_tile")
        .selectExpr(
            "tile = other_tile AS is_one_tile", "others", "explode(entries) AS x"
        )
        .selectExpr("is_one_tile", "x", "explode(others) AS y")
        .where("(x.mask & y.mask) != 0 AND (x.item < y.item OR NOT is_one_tile)")
        .selectExpr(
            "least(x.item, y.item) AS a",
            "greatest(x.item, y.item) AS b",
            "bit_count(x.mask & y.mask) AS shared",
        )
    )
