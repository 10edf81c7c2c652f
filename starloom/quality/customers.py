"""Entity resolution for customer IDs that refer to the same business."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, max_by, when

from starloom.functions.measures import zero_if_null
from starloom.functions.text import clean_text
from starloom.operators.frames import union_by_name
from starloom.operators.graph import connected_components, find_terminal_nodes
from starloom.operators.joins import skew_join, semi_join_keys


def resolve_surviving_accounts(customer_changes: DataFrame) -> DataFrame:
    """Resolve each customer to the surviving account at the end of its merge chain.

    A customer's merge target is its non-null `merged_into` with the highest `change_id`. `status`
    is "active" without a target, "merged" with one, and "cycle" if the chain loops, in which case
    the smallest ID in the cycle is used as the surviving ID.
    """
    merge_target = col("link")
    merge_order = when(col("merged_into").isNotNull(), col("change_id"))
    accounts = (
        customer_changes.where(col("customer_id").isNotNull())
        .groupBy(col("customer_id").alias("node"))
        .agg(max_by("merged_into", merge_order).alias("link"))
    )
    status = (
        when(merge_target.isNull(), "active")
        .when(col("hops").isNull(), "cycle")
        .otherwise("merged")
    )
    return accounts.join(
        find_terminal_nodes(accounts.where(merge_target.isNotNull())), "node", "left"
    ).select(
        col("node").alias("customer_id"),
        coalesce("end", "node").alias("surviving_id"),
        when(merge_target.isNull(), 0).otherwise(col("hops")).cast("int").alias("hops"),
        status.alias("status"),
    )


def find_duplicate_groups(
    customers: DataFrame, customer_changes: DataFrame
) -> DataFrame:
    """Assign each customer ID to a group, linked transitively by equal cleaned names or merges."""
    valid_customers = customers.where(col("id").isNotNull())
    ids = valid_customers.select("id").distinct()

    # Link each ID to the smallest ID with the same name to connect them without generating all pairs.
    names = valid_customers.select(
        col("id").alias("a"), clean_text("name").alias("name")
    )
    names = names.where(col("name") != "").distinct()
    min_id_per_name = names.groupBy("name").agg(F.min("a").alias("b"))
    name_edges = skew_join(names, min_id_per_name, "name").select("a", "b")

    merges = (
        customer_changes.select("customer_id", "merged_into").toDF("a", "b").dropna()
    )
    merge_edges = semi_join_keys(semi_join_keys(merges, ids.toDF("a")), ids.toDF("b"))

    components = connected_components(union_by_name([name_edges, merge_edges])).toDF(
        "customer_id", "group_id"
    )
    duplicate_counts = components.groupBy("group_id").agg(count("*").alias("others"))
    customer_groups = (
        ids.toDF("customer_id")
        .join(components, "customer_id", "left")
        .withColumn("group_id", coalesce("group_id", "customer_id"))
    )
    return skew_join(customer_groups, duplicate_counts, "group_id", "left").select(
        "customer_id", "group_id", (zero_if_null("others") + 1).alias("group_size")
    )
