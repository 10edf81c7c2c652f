"""Deterministic, size-bounded sampling for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

_HASH_RANGE = 1 << 52


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Deterministically sample at most `max_rows` rows by hashing `key_cols`.

    A pre-filter limits total task output to about twice that many rows, regardless of task count.
    """
    key_hash = pmod(xxhash64(*key_cols), _HASH_RANGE)
    fraction = min((2 * max_rows + 100) / max(df.count(), 1), 1)
    return (
        df.where(key_hash < int(fraction * _HASH_RANGE))
        .orderBy(key_hash, *key_cols)
        .limit(max_rows)
    )
