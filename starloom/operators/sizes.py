"""Size heuristics for choosing an execution strategy. They never affect a job's result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

# Spark's default broadcast threshold. Smaller inputs are not worth sampling or prefiltering.
SMALL_INPUT_BYTES = 10 << 20

# Maximum number of rows to broadcast, assuming a few fixed-width columns.
MAX_BROADCAST_ROWS = 1_000_000

# Below this much compressed input, the overhead of an extra task outweighs its benefit.
_REPARTITION_BYTES_PER_TASK = 256 << 10


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total source size of `df` without running a job; very large if unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def is_small_input(df: DataFrame) -> bool:
    """Return whether the total source size of `df` is known to be below `SMALL_INPUT_BYTES`."""
    return estimate_input_bytes(df) < SMALL_INPUT_BYTES


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint unless `row_count` exceeds the limit. Assumes fixed-width rows."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition small input to increase parallelism before expensive per-row work.

    Spark would read it in one or two tasks. Large input has enough partitions and is not shuffled.
    """
    num_tasks = min(
        estimate_input_bytes(df) // _REPARTITION_BYTES_PER_TASK,
        get_shuffle_partitions(df),
    )
    return df.repartition(num_tasks) if num_tasks > 1 and is_small_input(df) else df
