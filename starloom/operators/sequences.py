"""Skew-resistant window functions over each key's ordered rows.

A regular window sends all rows of a key to one task. This module samples the input to detect hot
keys and split each of them into ordered ranges called slices. The window runs within each slice,
and a small table with one row per slice carries running values across slice boundaries. Sampling
only determines the boundaries, so results are always exact. If there are no hot keys, a regular
window is used.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from starloom.functions.opaque import with_opaque_column
from starloom.operators.sizes import is_small_input

SLICE_ROWS = 100_000

# There are at most MAX_SAMPLE / SAMPLE_PER_SLICE boundaries regardless of input size; past that
# limit, slices grow instead. This bounds the size of both broadcast tables below.
SAMPLE_PER_SLICE = 10
MAX_SAMPLE = 200_000


@dataclass(frozen=True, eq=False)
class SequenceFunction(ABC):
    """A window function decomposed into within-slice and cross-slice computations."""

    value: Column

    @abstractmethod
    def within_slice(self, window: WindowSpec) -> Column:
        """Compute the partial result using only the rows in the slice."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Aggregate the slice into the state that other slices need."""

    @abstractmethod
    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute the value carried into a slice from the other slices' summaries."""

    @abstractmethod
    def combine(self, partial: Column, carry: Column) -> Column:
        """Merge the partial result with `carry`, which is null if nothing is carried over."""


def _cumulative_window(window: WindowSpec, last: int = Window.currentRow) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, last)


class RunningSum(SequenceFunction):
    """Cumulative sum of a non-null value, including the current row."""

    def within_slice(self, window):
        return F.sum(self.value).over(_cumulative_window(window))

    def summary(self, sort_key):
        return F.sum(self.value)

    def carry(self, summary, summary_window):
        return F.sum(summary).over(_cumulative_window(summary_window, -1))

    def combine(self, partial, carry):
        return coalesce(partial + carry, partial)


class RunningMax(SequenceFunction):
    """Cumulative maximum, including the current row and ignoring nulls."""

    def within_slice(self, window):
        return F.max(self.value).over(_cumulative_window(window))

    def summary(self, sort_key):
        return F.max(self.value)

    def carry(self, summary, summary_window):
        return F.max(summary).over(_cumulative_window(summary_window, -1))

    def combine(self, partial, carry):
        return greatest(partial, carry)


class _OffsetFunction(SequenceFunction):
    """Base for lag and lead. Wraps the value in a struct to distinguish null from a missing row."""

    @property
    def boxed(self) -> Column:
        return struct(self.value.alias("value"))

    def combine(self, partial, carry):
        return coalesce(partial, carry)["value"]


class Lag(_OffsetFunction):
    """The value from the previous row, or null for the first row."""

    def within_slice(self, window):
        return lag(self.boxed).over(window)

    def summary(self, sort_key):
        return max_by(self.boxed, sort_key)

    def carry(self, summary, summary_window):
        return lag(summary).over(summary_window)


class Lead(_OffsetFunction):
    """The value from the next row, or null for the last row."""

    def within_slice(self, window):
        return lead(self.boxed).over(window)

    def summary(self, sort_key):
        return min_by(self.boxed, sort_key)

    def carry(self, summary, summary_window):
        return lead(summary).over(summary_window)


@dataclass(frozen=True)
class Sequences:
    """A DataFrame wrapper that applies window functions per key, in ascending order."""

    _rows: DataFrame
    _key: Sequence[str]
    _order: Sequence[str]
    _is_cut: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        slice_rows: int | None = None,
    ) -> Sequences:
        """Wrap `df`, which must be unique on (`key`, `order`). Samples large input for hot keys."""
        if slice_rows is None and is_small_input(df):
            return cls(df, key, order, False)
        boundaries = _compute_slice_boundaries(
            df, key, order, slice_rows or SLICE_ROWS
        ).toArrow()
        if boundaries.num_rows == 0:
            return cls(df, key, order, False)
        max_boundaries = max(
            len(key_boundaries) for key_boundaries in boundaries["_cuts"]
        )
        df = _look_up(df, df.sparkSession.createDataFrame(boundaries), key)
        return cls(_with_slice(df, struct(*order), max_boundaries), key, order, True)

    def annotate(self, **funcs: SequenceFunction) -> Sequences:
        """Add one column per window function, named after its keyword argument."""
        group_cols = [*self._key, "_slice"] if self._is_cut else self._key
        window = Window.partitionBy(*group_cols).orderBy(*self._order)
        df = (
            _look_up(self._rows, self._carries(funcs), group_cols)
            if self._is_cut
            else self._rows
        )
        columns = {
            name: func.combine(
                func.within_slice(window),
                col("_carry")[name] if self._is_cut else lit(None),
            )
            for name, func in funcs.items()
        }
        return replace(self, _rows=df.withColumns(columns).drop("_carry"))

    def where(self, condition: Column) -> Sequences:
        """Filter the rows that subsequent window functions see, without an additional shuffle."""
        return replace(self, _rows=self._rows.where(condition))

    def rows(self) -> DataFrame:
        """Return the DataFrame with all columns added so far."""
        return self._rows.drop("_slice")

    def _carries(self, funcs: dict[str, SequenceFunction]) -> DataFrame:
        sort_key = struct(*self._order)
        summaries = (
            self._rows.where(col("_slice").isNotNull())
            .groupBy(*self._key, "_slice")
            .agg(*[func.summary(sort_key).alias(name) for name, func in funcs.items()])
        )
        summary_window = Window.partitionBy(*self._key).orderBy("_slice")
        carry_df = summaries.withColumns(
            {
                name: func.carry(col(name), summary_window)
                for name, func in funcs.items()
            }
        )
        return carry_df.select(*self._key, "_slice", struct(*funcs).alias("_carry"))


def _compute_slice_boundaries(
    df: DataFrame, key: Sequence[str], order: Sequence[str], slice_rows: int
) -> DataFrame:
    """Return, for each hot key, the ordered sort key values at which a new slice starts."""
    sample_interval = max(1, slice_rows // SAMPLE_PER_SLICE)
    row_hash = xxhash64(*key, *order)
    row = struct(*key, struct(*order).alias("_position"))
    sample = (
        df.where(pmod(row_hash, sample_interval) == 0)
        .groupBy(pmod(F.hash(*key, *order), MAX_SAMPLE))
        .agg(min_by(row, row_hash).alias("_row"))
        .select("_row.*")
    )
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy("_position"))
    return (
        sample.withColumn("_place", row_number)
        .where(col("_place") % SAMPLE_PER_SLICE == 0)
        .groupBy(*key)
        .agg(sort_array(collect_list("_position")).alias("_cuts"))
    )


def _with_slice(df: DataFrame, sort_key: Column, max_boundaries: int) -> DataFrame:
    """Assign each row's slice index by binary search of the boundaries; null for unsplit keys."""
    df = df.withColumn("_slice", when(col("_cuts").isNotNull(), 0))
    for power in reversed(range(max_boundaries.bit_length())):
        probe_index = col("_slice") + 2**power
        should_advance = try_element_at("_cuts", probe_index) <= sort_key
        df = df.withColumn(
            "_slice", when(should_advance, probe_index).otherwise(col("_slice"))
        )
    # Each step references the previous one three times, so inlining would take exponential time.
    return with_opaque_column(df, "_slice", col("_slice")).drop("_cuts")


def _look_up(df: DataFrame, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
    aliases = {name: f"_bounded_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    joined = df.join(
        broadcast(lookup_df.withColumnsRenamed(aliases)), conditions, "left"
    )
    return joined.drop(*aliases.values())
