"""Built-in market basket queries over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.baskets.centrality import compute_copurchase_rank
from starloom.baskets.itemsets import find_frequent_itemsets
from starloom.baskets.pairs import compute_copurchase_lift
from starloom.sources.operational import read_source


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return compute_copurchase_lift(read_source(spark, data_dir, "order_lines"))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product sets with at least 0.1% support, as candidates for bundles."""
    return find_frequent_itemsets(read_source(spark, data_dir, "order_lines"))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank centrality in the co-purchase graph."""
    return compute_copurchase_rank(read_source(spark, data_dir, "order_lines"))
