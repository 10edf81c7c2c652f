"""Skew-resistant joins for data where one key accounts for a large share of the rows.

When the many side is cheap to sample, such as a stored table, `lookup_join` and
`left_join_children` detect its hot keys and salt them. For other inputs, `skew_join` relies on
adaptive query execution (AQE) to split skewed partitions.

AQE splits a skewed join partition only if both inputs come directly from a shuffle and no
downstream operator relies on the join's partitioning. Joining to an aggregate on the same key
violates the first condition, and a subsequent `groupBy` on that key violates the second, so in both
cases one task silently receives every row of the hot key. `skew_join` avoids both problems.

Spark still switches to a broadcast join when its statistics show that one side is small enough.
If the join key is unique on both sides, there is no skew and a plain join is cheaper.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_set,
    expr,
    lit,
    when,
)

from starloom.operators.conform import quoted
from starloom.operators.hot_keys import (
    HotKeys,
    find_hot_keys,
    salt_both_sides,
    salt_count,
)
from starloom.operators.sizes import is_small_input

JoinKind = Literal["inner", "left", "left_semi", "left_anti"]


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: JoinKind = "inner",
    *,
    where: Column | None = None,
    null_safe: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, handling skew in `left`, or in either side for an inner join.

    Adding a hash of the key to the join condition forces a dedicated shuffle. Sorting on that hash
    first is also faster than comparing document numbers that share a long prefix.

    `where` adds a join condition on non-key columns, and `null_safe` lets null keys match.
    `hot` specifies which values of the first join key to salt. The key columns appear once in the
    result and are taken from `left`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if hot:
        left, right = salt_both_sides(left, right, salt_count(keys[0], hot))
        joined = skew_join(
            left, right, [*keys, "_salt"], how, where=where, null_safe=null_safe
        )
        return joined.drop("_salt")

    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"{key} is {left_types[key]} on the left but {right_types[key]}"
            )

    aliases = {key: f"_right_{key}" for key in keys}
    left_keys = list(map(quoted, aliases))
    right_keys = list(map(quoted, aliases.values()))
    eq_op = "<=>" if null_safe else "="
    hash_match = f"hash({', '.join(left_keys)}) = hash({', '.join(right_keys)})"
    key_matches = [
        f"{lhs} {eq_op} {rhs}" for lhs, rhs in zip(left_keys, right_keys, strict=True)
    ]
    conditions = [expr(" AND ".join([hash_match, *key_matches]))]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def keys_to_salt(df: DataFrame, lookup_df: DataFrame, on: str) -> HotKeys:
    """Return the hot keys of `df`, or no keys if `lookup_df` is small enough to broadcast."""
    return {} if is_small_input(lookup_df) else find_hot_keys(df, on)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    how: JoinKind = "inner",
    *,
    where: Column | None = None,
) -> DataFrame:
    """Join `df` many-to-one to `lookup_df`, salting hot join keys."""
    return skew_join(
        df, lookup_df, on, how, where=where, hot=keys_to_salt(df, lookup_df, on)
    )


def left_join_children(
    parents: DataFrame,
    children: DataFrame,
    on: str,
    hot: HotKeys | None = None,
    **flags: Column,
) -> DataFrame:
    """Left join unique parents to their children, handling right-side skew that AQE cannot split.

    `hot` specifies the keys to salt, each of which must have a child. By default they are detected
    from `children`. Each entry in `flags` is a non-null predicate on the child columns and adds a
    boolean column that is true if any row of the same parent matches. Computing the flags does not
    shuffle the result again.
    """
    hot = find_hot_keys(children, on) if hot is None else hot
    hot = {key: num_salts for key, num_salts in hot.items() if key is not None}
    if not hot:
        return _with_flags(parents.join(children, on, "left"), [on], flags)

    num_salts = salt_count(on, hot)
    join_keys = [on, "_salt"]
    is_hot = num_salts > 1
    salted, replicated = salt_both_sides(
        children.withColumn("_found", lit(True)), parents, num_salts
    )
    joined = _with_flags(replicated.join(salted, join_keys, "left"), join_keys, flags)
    for name, condition in flags.items():
        # A hot key's rows span multiple tasks, so collect the flagged hot keys separately.
        flagged_keys = children.where(is_hot & condition).agg(collect_set(on)).scalar()
        flag = when(is_hot, array_contains(flagged_keys, col(on))).otherwise(col(name))
        joined = joined.withColumn(name, flag)
    return joined.where(~is_hot | col("_found")).drop("_salt", "_found")


def semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows matching `keys_df`, which holds distinct values of some columns of `df`."""
    return skew_join(df, keys_df, keys_df.columns, "left_semi")


def anti_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in `keys_df`. Rows with a null key never match and are kept."""
    return skew_join(df, keys_df, keys_df.columns, "left_anti")


def _with_flags(
    df: DataFrame, group_cols: Sequence[str], flags: Mapping[str, Column]
) -> DataFrame:
    for name, condition in flags.items():
        df = df.withColumn(
            name, bool_or(condition).over(Window.partitionBy(*group_cols))
        )
    return df
