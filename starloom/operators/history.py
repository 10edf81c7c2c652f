"""Type 2 slowly changing dimensions (SCD2) built from a change log.

A change log has `change_id` (the source's sequence number), `changed_at` (the effective timestamp),
the entity key and the entity's full new state. Rows may be duplicated and arrive out of order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    sha2,
    struct,
    substring,
    when,
)

from starloom.operators.selection import latest_per_key
from starloom.operators.sequences import Lead, Lag, Sequences


def has_key_and_timestamp(key: str) -> Column:
    """Check that a change has a non-null key and `changed_at`, both required for versioning."""
    return col(key).isNotNull() & col("changed_at").isNotNull()


def build_scd2_versions(
    changes: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per entity and period in which its `tracked_cols` were unchanged.

    A version covers [`valid_from`, `valid_to`), and `valid_to` is null for the current version.
    Changes with the same timestamp are deduplicated by keeping the highest `change_id`. A change
    that alters no tracked column does not create a new version.
    """
    valid_changes = changes.where(has_key_and_timestamp(key)).select(
        key, col("changed_at").alias("valid_from"), "change_id", *tracked_cols
    )
    deduplicated = latest_per_key(valid_changes, [key, "valid_from"], ["change_id"])
    state = struct(*tracked_cols)
    return (
        Sequences.of(deduplicated, [key], ["valid_from"])
        .annotate(_state_before=Lag(state))
        .where(~state.eqNullSafe(col("_state_before")))
        .annotate(valid_to=Lead(col("valid_from")))
        .rows()
        .select(key, "valid_from", "valid_to", *tracked_cols)
    )


def surrogate_key(key: str) -> Column:
    """Return a version's surrogate key: a 128-bit hash of its entity key and `valid_from`.

    Unlike a sequential ID, it needs no global sort and is stable across reloads and late changes.
    """
    hash_input = concat_ws(
        "@", col(key).cast("string"), col("valid_from").cast("string")
    )
    return substring(sha2(hash_input, 256), 1, 32)


def diff_rows(
    before: DataFrame, after: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Diff two DataFrames, adding an `outcome` per key: inserted, removed, updated or unchanged.

    `key_cols` must form a unique, non-null key in both. Values come from `after`, or from `before`
    for removed rows.
    """
    values = struct(*[name for name in after.columns if name not in key_cols])
    old, new = col("_old"), col("_new")
    outcome = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "removed")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )
    return (
        before.select(*key_cols, values.alias("_old"))
        .join(after.select(*key_cols, values.alias("_new")), list(key_cols), "full")
        .select(
            *key_cols, coalesce(new, old).alias("_values"), outcome.alias("outcome")
        )
        .select(*key_cols, "_values.*", "outcome")
    )
