"""Deduplication and top-N selection that reduce each group before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `order_by`. Nulls sort lowest."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order_by))
    return df.groupBy(*keys).agg(latest_row.alias("_winner")).select(*keys, "_winner.*")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group by `order_by`, numbered from 1 in `rank_col`.

    Spark limits each group to `n` rows within every task before the shuffle, provided that `n`
    does not exceed `spark.sql.optimizer.windowGroupLimitThreshold` (1,000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)
