"""Idempotent key-based appends, upserts and deletes for stored tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from starloom.functions.measures import total
from starloom.operators.conform import conform
from starloom.operators.joins import skew_join
from starloom.operators.prefilter import prefilter
from starloom.operators.selection import latest_per_key
from starloom.operators.sizes import estimate_input_bytes, is_small_input
from starloom.sources.scratch import persisted
from starloom.sources.table import Table

log = logging.getLogger(__name__)


class Appendable(Protocol):
    """Interface for the target of an insert-only load, backed by files or a database."""

    spark: SparkSession
    schema: StructType
    key: Sequence[str]

    def read_near(self, df: DataFrame) -> DataFrame:
        """Return a superset of the stored rows that match a row of `df` on all of its columns."""

    def append(self, df: DataFrame) -> int:
        """Append the rows atomically and return the row count."""


def find_stored_matches(
    table: Appendable, batch_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return a superset of the stored rows that match the batch on the `on` columns.

    The batch must use the table's column types. Only partitions that can contain matches are read.
    If those are much larger than the batch, other rows are filtered out at scan time to avoid
    shuffling them.
    """
    stored_df = table.read_near(batch_df.select(*on))
    if not is_small_input(stored_df) and estimate_input_bytes(
        stored_df
    ) > 10 * estimate_input_bytes(batch_df):
        return prefilter(stored_df, batch_df, *on)
    return stored_df


def append_new_rows(
    table: Appendable, df: DataFrame, on: Sequence[str] | None = None
) -> int:
    """Append the rows whose `on` values (by default, the table's key) are not yet in the table.

    Return the number of rows appended.
    """
    on = on or table.key
    df = conform(df, table.schema)
    stored_keys_df = find_stored_matches(table, df, on).select(*on).distinct()
    return table.append(skew_join(df, stored_keys_df, on, "left_anti", null_safe=True))


def upsert_latest(table: Table, df: DataFrame, sequence_col: str) -> int:
    """Upsert the latest row per key by `sequence_col`, unless the stored row is at least as new.

    The result does not depend on the order of the batches. Return the number of keys changed.
    """
    latest_df = latest_per_key(conform(df, table.schema), table.key, [sequence_col])
    matches_df = find_stored_matches(table, latest_df, table.key)
    stored_df = matches_df.select(*table.key, col(sequence_col).alias("_stored"))
    is_stale = col(sequence_col) <= col("_stored")
    return table.upsert(
        skew_join(
            latest_df, stored_df, table.key, "left_anti", where=is_stale, null_safe=True
        )
    )


def delete_by_keys(table: Table, keys_df: DataFrame) -> int:
    """Delete all rows whose key is in `keys_df` and return the number of rows deleted.

    As with SQL's IN, duplicate, unknown and null keys are ignored.
    """
    keys_df = conform(
        keys_df, StructType([table.schema[name] for name in table.key])
    ).distinct()
    stored_df = find_stored_matches(table, keys_df, table.key)
    key_counts_df = stored_df.groupBy(*table.key).agg(count("*").alias("_rows"))
    matched_df = key_counts_df.join(keys_df, table.key, "left_semi")
    with persisted(matched_df):
        deleted_count = matched_df.agg(total("_rows")).first()[0]
        if deleted_count:
            table.delete(matched_df)
    log.info("deleted %d rows from %s", deleted_count, table.path)
    return deleted_count
