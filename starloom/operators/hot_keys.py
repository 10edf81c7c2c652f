"""Hot key detection and salting for skewed data.

Hot keys are detected by sampling, and each gets a number of salts proportional to its row count.
Sampling affects only partitioning: results are exact regardless of the sample.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil, log2
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    grouping,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from starloom.operators.sizes import is_small_input, get_shuffle_partitions

# Maps each hot key value to the number of salts its rows are distributed across.
HotKeys = Mapping[Any, int]

SAMPLE_FRACTION = 0.001

# Minimum sample count for a hot key, equivalent to about 20,000 input rows.
HOT_IN_SAMPLE = 20

# Only the most frequent keys are salted. Any other key holds less than 0.1% of the rows.
MAX_HOT_KEYS = 1000

# Multiple salts per task smooth out uneven hash partitioning.
_SALTS_PER_TASK = 8


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Return salt counts for values of `key` with over a quarter of an average task's rows.

    Null is treated as a value. This scans only the key column, and skips small inputs entirely.
    """
    if is_small_input(df):
        return {}
    counts = (
        df.select(key)
        .sample(SAMPLE_FRACTION, seed=1)
        .rollup(key)
        .agg(F.count("*").alias("sampled"), grouping(key).alias("is_total"))
        .where(col("sampled") >= HOT_IN_SAMPLE)
        .orderBy(desc("is_total"), desc("sampled"))
        .take(1 + MAX_HOT_KEYS)
    )
    if not counts:
        return {}
    total, *key_counts = counts
    rows_per_salt = total.sampled / (_SALTS_PER_TASK * get_shuffle_partitions(df))
    required_salts = {row[key]: row.sampled / rows_per_salt for row in key_counts}
    return {
        value: 2 ** ceil(log2(num_salts))
        for value, num_salts in required_salts.items()
        if num_salts > 2
    }


def salt_count(key: str, hot: HotKeys) -> Column:
    """Return the number of salts for the row's key, or 1 if it is not a hot key."""
    count = when(col(key).isNull(), hot.get(None, 1))
    for num_salts in sorted(set(hot.values())):
        count = count.when(
            col(key).isin([value for value in hot if hot[value] == num_salts]),
            num_salts,
        )
    return count.otherwise(1)


def salt_both_sides(
    left: DataFrame, right: DataFrame, num_salts: Column
) -> tuple[DataFrame, DataFrame]:
    """Add `_salt` to both join sides: left rows get one salt, right rows are replicated per salt.

    Unlike a random salt, this is deterministic across task retries. The hash includes the partition
    ID so that even identical rows are distributed across salts.
    """
    row_salt = when(
        num_salts > 1, pmod(F.hash(*left.columns, spark_partition_id()), num_salts)
    )
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return left.withColumn("_salt", row_salt.otherwise(0)), right.withColumn(
        "_salt", all_salts
    )
