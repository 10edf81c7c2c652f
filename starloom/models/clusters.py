"""Grouping customers by the mix of product categories that they buy."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    expr,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
)

from starloom.operators.frames import empty_df
from starloom.operators.joins import skew_join
from starloom.operators.sequences import RunningSum, Sequences
from starloom.reports.sales import purchases
from starloom.schemas import BIGINT, DOUBLE, INT, STRING, schema_of
from starloom.sources.scratch import materialize

_MEMBER_SCHEMA = schema_of(
    customer_id=BIGINT, line_count=BIGINT, cluster_no=INT, distance=DOUBLE
)
_CENTROID_SCHEMA = schema_of(cluster_no=INT, category=STRING, mean_share=DOUBLE)


@dataclass(frozen=True)
class Clusters:
    """`members` has each customer's cluster, and `means` each cluster's share per category."""

    members: DataFrame
    means: DataFrame


def cluster_customers(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    count: int = 8,
    seed: int = 1,
) -> Clusters:
    """Cluster the profiles, each the share of a customer's lines per category, with k-means.

    A member's `distance` is Euclidean, from its profile to the mean of its cluster's profiles.
    """
    bought = purchases(orders.dropna(subset=["customer_id"]), lines, products)
    counts = materialize(bought.groupBy("customer_id", "category").count().dropna())
    categories = counts.select("category", lit(0).alias("all")).distinct()
    numbered = Sequences.of(categories, ["all"], ["category"]).annotate(
        index=RunningSum(lit(1))
    )
    indexes = materialize(
        numbered.rows().selectExpr("category", "int(index - 1) AS index")
    )
    if indexes.isEmpty():
        return Clusters(
            empty_df(orders.sparkSession, _MEMBER_SCHEMA),
            empty_df(orders.sparkSession, _CENTROID_SCHEMA),
        )

    profiles = _build_profiles(skew_join(counts, indexes, "category"), indexes.count())
    model = KMeans(k=count, seed=seed, tol=1e-3, predictionCol="cluster_no").fit(
        profiles
    )
    assigned = materialize(model.transform(profiles).drop("features"))
    shares = assigned.select(
        "customer_id", "line_count", "cluster_no", inline("shares")
    )
    sizes = assigned.groupBy("cluster_no").count()
    means = materialize(
        shares.join(broadcast(sizes), "cluster_no")
        .groupBy("cluster_no", "index")
        .agg((F.sum("share") / F.max("count")).alias("mean_share"))
    )
    return Clusters(
        _with_centroid_distance(shares, means),
        means.join(indexes, "index").select(_CENTROID_SCHEMA.names),
    )


def _build_profiles(counts: DataFrame, categories: int) -> DataFrame:
    """Per customer, the `shares` of only the categories bought, also as a sparse vector."""
    share = "struct(line.index AS index, line.count / line_count AS share)"
    profiles = materialize(
        counts.groupBy("customer_id")
        .agg(
            F.sum("count").alias("line_count"),
            sort_array(collect_list(struct("index", "count"))).alias("lines"),
        )
        .selectExpr(
            "customer_id", "line_count", f"transform(lines, line -> {share}) AS shares"
        )
    )
    # No function builds a sparse vector, but `from_json` reads one from its fields.
    fields = f"0 AS type, {categories} AS size, shares.index AS indices, shares.share AS values"
    as_json = to_json(expr(f"struct(struct({fields}) AS vector)"))
    vector = from_json(as_json, schema_of(vector=VectorUDT()))["vector"]
    return profiles.withColumn("features", vector)


def _with_centroid_distance(shares: DataFrame, means: DataFrame) -> DataFrame:
    """The categories that a customer does not buy add the rest of the mean's squared length.

    That rest is a difference of sums, which are taken in decimals so that they cancel exactly.
    """
    square = F.pow("mean_share", 2).cast("decimal(27, 26)")
    lengths = means.groupBy("cluster_no").agg(F.sum(square).alias("whole"))
    return (
        skew_join(shares, means, ["cluster_no", "index"])
        .groupBy("customer_id", "line_count", "cluster_no")
        .agg(
            F.sum(expr("pow(share - mean_share, 2)")).alias("own"),
            F.sum(square).alias("met"),
        )
        .join(broadcast(lengths), "cluster_no")
        .withColumn("distance", expr("sqrt(own + double(whole - met))"))
        .select(_MEMBER_SCHEMA.names)
    )
