"""Weighted PageRank on the product co-purchase graph, with shared basket counts as edge weights.

Small baskets are aggregated once into weighted edges between products. A large basket is never
expanded into pairs; it becomes a hub node that sums its products' contributions and propagates the
total to each of them. Each iteration thus reads only the edges and hubs, not the order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    stack,
)

from starloom.baskets.contents import Baskets, compute_basket_sizes
from starloom.operators.concurrency import run_concurrently
from starloom.operators.frames import union_by_name
from starloom.operators.joins import skew_join
from starloom.operators.sizes import broadcast_if_small
from starloom.sources.scratch import materialize

# Materialize the scores after this many iterations to truncate the query plan.
_ITERATIONS_PER_WRITE = 2


def compute_copurchase_rank(
    lines: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the PageRank `score` and `partner_count` of every co-purchased product."""
    baskets = Baskets.of(lines)
    hub_sizes = compute_basket_sizes(baskets.large).where(col("size") > 1)
    hubs = materialize(skew_join(baskets.large, hub_sizes, "basket"))
    edges = materialize(_links(baskets))

    weights = union_by_name(
        [edges, hubs.select("item", (col("size") - 1).alias("weight"))]
    )
    products = materialize(
        weights.groupBy("item")
        .agg(F.sum("weight").alias("total_weight"))
        .withColumn("slot", monotonically_increasing_id())
    )
    partner_counts, scores = run_concurrently(
        lines.sparkSession,
        lambda: materialize(_count_distinct_partners(edges, hubs, products)),
        lambda: _compute_pagerank(edges, hubs, products, iterations, damping),
    )
    return partner_counts.join(scores, "item").withColumnRenamed("item", "product_id")


def _compute_pagerank(
    edges: DataFrame,
    hubs: DataFrame,
    products: DataFrame,
    iterations: int,
    damping: float,
) -> DataFrame:
    product_count = products.count()
    transitions = materialize(_build_transition_weights(edges, hubs, products))
    uniform_score = 1 / max(product_count, 1)
    score_expr = ((1 - damping) * uniform_score + damping * col("received")).alias(
        "score"
    )
    scores = products.select("item", lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        scores = _propagate_scores(
            broadcast_if_small(scores, product_count), transitions, hubs
        ).select("item", score_expr)
        if iteration % _ITERATIONS_PER_WRITE == 0:
            scores = materialize(scores)
    return scores


def _links(baskets: Baskets) -> DataFrame:
    pair_counts = baskets.small_pairs().groupBy("a", "b").count()
    symmetric_edges = stack(lit(2), "a", "b", "b", "a").alias("item", "partner")
    return pair_counts.select(symmetric_edges, col("count").alias("weight"))


def _build_transition_weights(
    edges: DataFrame, hubs: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the normalized weight (`share`) from each item to a `partner` or a `basket` hub.

    A hub's total includes the item's own contribution, so a self-loop with negative weight
    cancels it out.
    """
    hub_edges = hubs.select("item", "basket", lit(1).alias("weight"))
    self_loops = hubs.groupBy("item").agg(
        col("item").alias("partner"), (-count("*")).alias("weight")
    )
    return skew_join(
        union_by_name([edges, hub_edges, self_loops]), products, "item"
    ).select(
        "item",
        "partner",
        "basket",
        (col("weight") / col("total_weight")).alias("share"),
    )


def _propagate_scores(
    scores: DataFrame, transitions: DataFrame, hubs: DataFrame
) -> DataFrame:
    contributions = (
        skew_join(transitions, scores, "item")
        .groupBy("partner", "basket")
        .agg(F.sum(col("score") * col("share")).alias("sent"))
    )
    return (
        skew_join(contributions, hubs, "basket", "left")
        .groupBy(coalesce("partner", "item").alias("item"))
        .agg(F.sum("sent").alias("received"))
    )


def _count_distinct_partners(
    edges: DataFrame, hubs: DataFrame, products: DataFrame
) -> DataFrame:
    """Count distinct partners by OR-ing bitmaps, so one hub row covers up to 64 products."""
    product_bits = products.select(
        col("item").alias("partner"),
        shiftright("slot", 6).alias("word"),
        expr("shiftleft(1L, int(slot % 64))").alias("bits"),
    )
    hub_bitmaps = (
        skew_join(hubs.withColumnRenamed("item", "partner"), product_bits, "partner")
        .groupBy("basket", "word")
        .agg(bit_or("bits").alias("bits"))
    )
    self_bits = product_bits.withColumnRenamed("partner", "item")
    edge_bits = skew_join(edges, product_bits, "partner")
    hub_bits = skew_join(hubs, hub_bitmaps, "basket")
    return (
        union_by_name([edge_bits, hub_bits, self_bits])
        .groupBy("item", "word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy("item")
        .agg((F.sum(bit_count("bits")) - 1).alias("partner_count"))
    )
