"""Date expressions. All timestamps are naive (wall-clock), so no result depends on a time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    current_date,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    extract,
    floor,
    lit,
    make_date,
    month,
    pmod,
    sequence,
    trunc,
    weekday,
    when,
    year,
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. Plain `F.lit` would apply the Python process's time zone."""
    if timestamp.tzinfo is not None:
        raise ValueError(
            f"expected a wall-clock time without a zone, got {timestamp.isoformat()}"
        )
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def as_of_date(day: date | None = None) -> Column:
    """Return `day` as a literal, defaulting to the current date in the session time zone."""
    return current_date() if day is None else lit(day)


def date_key(day: Column | str) -> Column:
    """Convert a date to its yyyyMMdd integer key in the date dimension."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def date_from_key(key: Column | str) -> Column:
    """Convert a yyyyMMdd integer key to a date."""
    key = _to_column(key)
    return make_date(floor(key / 10_000), pmod(floor(key / 100), 100), pmod(key, 100))


def is_weekend(day: Column | str) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return weekday(day) >= 5


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before `day`."""
    return date_sub(day, weekday(day))


def month_start(day: Column | str) -> Column:
    """Return the first day of the month containing `day`."""
    return trunc(day, "month")


def year_start(day: Column | str) -> Column:
    """Return 1 January of the year containing `day`."""
    return trunc(day, "year")


def year_end(day: Column | str) -> Column:
    """Return 31 December of the year containing `day`."""
    return make_date(year(day), lit(12), lit(31))


def date_range(start: Column, end: Column) -> Column:
    """Return an array of dates from `start` to `end` inclusive, or null if `end` is earlier."""
    return when(start <= end, sequence(start, end))


def days_of_year(day: Column | str) -> Column:
    """Return an array of all dates in the year containing `day`."""
    return date_range(year_start(day), year_end(day))


def start_of_day(day: Column | str) -> Column:
    """Convert a date to a timestamp at 00:00."""
    return _to_column(day).cast("timestamp_ntz")


def first_effective_date(timestamp: Column | str) -> Column:
    """Return the first date that starts (00:00) at or after `timestamp`."""
    day = _to_column(timestamp).cast("date")
    return when(start_of_day(day) == _to_column(timestamp), day).otherwise(
        date_add(day, 1)
    )


def lag_days(start: Column | str, end: Column | str) -> Column:
    """Return the days between two milestone dates, possibly negative, or 0 if either is null."""
    return coalesce(datediff(end, start), lit(0))


def full_days_between(start: Column | str, end: Column | str) -> Column:
    """Count the full 24-hour periods between two timestamps, truncating towards zero."""
    return extract(lit("day"), _to_column(end) - _to_column(start))
