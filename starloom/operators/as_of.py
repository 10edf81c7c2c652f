"""Point-in-time (as-of) joins against an entity's history.

Joining on the entity key and filtering by time compares every row of a hot key with every one of
its changes. These joins instead narrow the candidates first by month and then by day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    month,
    sequence,
    struct,
    when,
    xxhash64,
    year,
)

from starloom.functions.dates import first_effective_date, month_start
from starloom.operators.frames import union_by_name
from starloom.operators.history import has_key_and_timestamp
from starloom.operators.hot_keys import MAX_HOT_KEYS
from starloom.operators.joins import keys_to_salt, skew_join
from starloom.operators.sequences import RunningMax, Sequences
from starloom.sources.scratch import materialize

# Entities with at most this many versions skip month bucketing: rows are compared with each version.
MANY_VERSIONS = 32


def join_as_of(df: DataFrame, versions: DataFrame, key: str, day: str) -> DataFrame:
    """Left join each row to the version of its entity that was valid at 00:00 on `day`.

    An entity's versions cover [`valid_from`, `valid_to`) and must not overlap. `versions` is read
    twice, so pass a stored or materialized DataFrame. `df` is joined once: on the entity key and,
    for the entities with the most versions, also on a month bucket.
    """
    first_day = col("_first_day")
    end_day = col("_end_day")
    # Drop versions that span no midnight, as they can never match. At most one per day remains.
    daily_versions = (
        versions.withColumn("_first_day", first_effective_date("valid_from"))
        .withColumn("_end_day", first_effective_date("valid_to"))
        .where(end_day.isNull() | (first_day < end_day))
    )
    bucketed_entities = (
        daily_versions.groupBy(key)
        .agg(
            count(first_day).alias("versions"),
            F.max(_month_number(first_day)).alias("latest"),
        )
        .where(col("versions") > MANY_VERSIONS)
        .orderBy(desc("versions"))
        .take(MAX_HOT_KEYS)
    )
    join_keys = [key]
    hot_keys = keys_to_salt(df, versions, key)
    if bucketed_entities:
        is_bucketed = col(key).isin([entity[key] for entity in bucketed_entities])
        latest_month = lit(max(entity.latest for entity in bucketed_entities))

        def month_bucket(date_col: Column) -> Column:
            """Return the month bucket, capped at the latest month since no version starts later."""
            return when(
                is_bucketed, least(_month_number(date_col), latest_month)
            ).otherwise(0)

        daily_versions = daily_versions.withColumn(
            "_month", explode(sequence(month_bucket(first_day), month_bucket(end_day)))
        )
        df = df.withColumn("_month", month_bucket(col(day)))
        join_keys = [key, "_month"]
    is_effective = (first_day <= col(day)) & (end_day.isNull() | (col(day) < end_day))
    joined = skew_join(
        df, daily_versions, join_keys, "left", where=is_effective, hot=hot_keys
    )
    return joined.drop("_month", "_first_day", "_end_day")


def join_as_known(
    df: DataFrame,
    changes: DataFrame,
    key: str,
    day: str,
    known_at: str,
    columns: Sequence[str],
) -> DataFrame:
    """Join each distinct row to its entity's state at 00:00 on `day`, as known at `known_at`.

    This bitemporal lookup adds `columns` from the latest change in effect by then, among those with
    `entered_at` at or before `known_at`. The columns are null if there is no such change.
    """
    change_events = materialize(
        changes.where(has_key_and_timestamp(key))
        .groupBy(
            key,
            first_effective_date("changed_at").alias("_day"),
            col("entered_at").alias("_at"),
        )
        .agg(F.max(struct("changed_at", "change_id", *columns)).alias("_change"))
    )
    with_effective_day = _with_latest_known_day(
        df, change_events, key, col(day), col(known_at)
    )
    row = struct(*df.columns)
    lookups = with_effective_day.select(
        key,
        "_day",
        col(known_at).alias("_at"),
        xxhash64(row).alias("_tie"),
        row.alias("_row"),
    )
    # Within each effective day, replay changes and lookups in time order. Changes have a null
    # `_tie`, so they sort before lookups with the same timestamp.
    timeline = Sequences.of(
        union_by_name([change_events, materialize(lookups)]),
        [key, "_day"],
        ["_at", "_tie"],
    )
    return (
        timeline.annotate(_known=RunningMax(col("_change")))
        .rows()
        .where(col("_tie").isNotNull())
        .select("_row.*", *[col("_known")[name].alias(name) for name in columns])
    )


def _month_number(day: Column) -> Column:
    return 12 * year(day) + month(day)


def _with_latest_known_day(
    df: DataFrame, change_events: DataFrame, key: str, day: Column, known_at: Column
) -> DataFrame:
    """Add `_day`, the latest effective date on or before `day` among changes known at `known_at`."""
    days = change_events.groupBy(key, month_start("_day").alias("_month"), "_day").agg(
        F.min("_at").alias("_at")
    )
    months = days.groupBy(key, "_month").agg(F.min("_at").alias("_at"))
    is_known = col("_at") <= known_at
    hot_keys = keys_to_salt(df, change_events, key)
    # The date is either in the row's own month or in the latest earlier month with a known change.
    is_earlier_month = col("_month") < month_start(day)
    candidates = (
        skew_join(
            df, months, key, "left", where=is_known & is_earlier_month, hot=hot_keys
        )
        .groupBy(*df.columns)
        .agg(F.max("_month").alias("_earlier"))
        .select(
            *df.columns, explode(array(month_start(day), "_earlier")).alias("_month")
        )
    )
    is_effective = col("_day") <= day
    return (
        skew_join(
            candidates,
            days,
            [key, "_month"],
            "left",
            where=is_known & is_effective,
            hot=hot_keys,
        )
        .groupBy(*df.columns)
        .agg(F.max("_day").alias("_day"))
    )
