"""Global sorting and row numbering without shuffling all rows to a single partition.

Rows are range-partitioned, sorted and numbered within each partition. The result is materialised so
that partition boundaries stay fixed even if an executor is lost. Cumulative partition totals then
convert local positions to global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from starloom.llm.documents import boxed, content_hash
from starloom.operators.conform import quoted
from starloom.sources.scratch import materialize

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def sort_globally(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Sort by `sort_cols` ascending, nulls first, within and across partitions.

    Ties are broken by a content hash and then by source partition ID, so even identical rows can
    be spread over several partitions.
    """
    sort_exprs = [col(quoted(name)) for name in sort_cols] + [
        content_hash(df),
        spark_partition_id(),
    ]
    aliases = [f"order_{index}" for index in range(len(sort_exprs))]
    keyed_df = df.select(
        boxed(df), *[expr.alias(name) for expr, name in zip(sort_exprs, aliases)]
    )
    return (
        keyed_df.repartitionByRange(*aliases)
        .sortWithinPartitions(*aliases)
        .select("row.*")
    )


def with_partition_offset(
    materialized_df: DataFrame, partition_cols: Sequence[str], size: Column
) -> DataFrame:
    """Add `part_start`, the sum of `size` over all rows in preceding partitions.

    `partition_cols` must have few distinct values per Spark partition to keep the broadcast small.
    """
    preceding_window = Window.orderBy(*partition_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals_df = materialized_df.groupBy(*partition_cols).agg(F.sum(size).alias("size"))
    offset = coalesce(F.sum("size").over(preceding_window), lit(0))
    return materialized_df.join(
        broadcast(totals_df.select(*partition_cols, offset.alias("part_start"))),
        list(partition_cols),
    )


def assign_row_numbers(
    df: DataFrame, sort_cols: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return `row` structs with a gapless 0-based `number` in `sort_cols` order, and the row count."""
    materialized_df = materialize(
        sort_globally(df, sort_cols).select(
            boxed(df),
            spark_partition_id().alias("part"),
            (monotonically_increasing_id() % (1 << _ROW_BITS)).alias("place"),
        )
    )
    with_offsets_df = with_partition_offset(materialized_df, ["part"], lit(1))
    return (
        with_offsets_df.selectExpr("row", "part_start + place AS number"),
        materialized_df.count(),
    )
