"""Graph algorithms that converge in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates the query plan and limits
recomputation after an executor failure to one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from starloom.operators.frames import union_by_name
from starloom.operators.joins import skew_join
from starloom.sources.scratch import materialize


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Follow `link` from each `node` to a node with no outgoing edge. `node` must be unique.

    Returns `node`, `end` and `hops`. If a path enters a cycle, `hops` is null and `end` is the
    smallest node in the cycle. Each iteration doubles the distance covered (pointer jumping), and
    finished paths are used only as jump targets.
    """
    is_finished = col("is_over")
    paths = materialize(
        edges.select(
            "node",
            "link",
            col("link").alias("end"),
            col("link").alias("smallest"),
            col("link").alias("smallest_lately"),
            lit(1).cast("long").alias("hops"),
            lit(False).alias("is_over"),
        )
    )
    finished_dfs = []
    while True:
        active_paths = paths.where(~is_finished)
        paths = materialize(
            _pointer_jump(active_paths, union_by_name([*finished_dfs, active_paths]))
        )
        finished_dfs.append(paths.where(is_finished))
        if _only_cycles_remain(paths):
            break
    cyclic_paths = paths.where(~is_finished).select(
        "node", col("smallest_lately").alias("end")
    )
    return union_by_name(
        [union_by_name(finished_dfs).select("node", "end", "hops"), cyclic_paths]
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` (its smallest member) for undirected edges from `a` to `b`.

    Nodes that are their own component ID are omitted. This alternates the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never
    collect a node's neighbours in one task and never increase the number of edges.
    """
    edges = _distinct_edges(edges)
    while not _is_forest_of_stars(edges):
        edges = _distinct_edges(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _pointer_jump(active_paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    """Extend each active path with the path that starts at its current end node."""
    next_paths = all_paths.select(
        col("node").alias("end"),
        struct("end", "smallest", "hops", "is_over").alias("next"),
    )
    next_path = col("next")
    return skew_join(active_paths, next_paths, "end", "left").select(
        "node",
        "link",
        coalesce(next_path["end"], "end").alias("end"),
        least(next_path["smallest"], "smallest").alias("smallest"),
        next_path["smallest"].alias("smallest_lately"),
        (col("hops") + coalesce(next_path["hops"], lit(0))).alias("hops"),
        coalesce(next_path["is_over"], lit(True)).alias("is_over"),
    )


def _only_cycles_remain(paths: DataFrame) -> bool:
    """Check whether every active path has an active successor with the same `smallest_lately`.

    If so, none of them can terminate. The value is then constant around each cycle, and it must be
    the cycle's smallest node because the latest segment of some path in the cycle contains it.
    """
    active_paths = paths.where(~col("is_over"))
    successors = active_paths.select(col("node").alias("link"), "smallest_lately")
    return skew_join(
        active_paths, successors, successors.columns, "left_anti"
    ).isEmpty()


def _distinct_edges(edges: DataFrame) -> DataFrame:
    a, b = (col(name) for name in edges.columns)
    ordered = edges.where(a != b).select(
        greatest(a, b).alias("high"), least(a, b).alias("low")
    )
    return materialize(ordered.distinct())


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_join(edges, min_neighbours, "low", "left")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    low, smallest = col("low"), col("smallest")
    return skew_join(edges, _smallest_neighbours(edges), "high").select(
        when(low == smallest, col("high")).otherwise(low).alias("high"),
        smallest.alias("low"),
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees.where((col("is_high") == 1) & (col("edges") > 1)).isEmpty()
