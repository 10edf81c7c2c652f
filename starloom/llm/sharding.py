"""Deterministically shuffle rows into equally sized shards using only DataFrame functions.

A keyed Feistel network permutes the global row numbers, and the permuted rows are assigned to
shards round-robin. A row's shard and slot depend only on its row number, the row count and the
seed. See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    when,
    xxhash64,
)

from starloom.llm.ordering import assign_row_numbers

FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudorandom permutation of the integers in `[0, size)`.

    The network permutes the smallest near-square grid that covers the range. Out-of-range results
    are handled by cycle walking: the network is reapplied until the value is back in range.
    """

    size: int
    seed: int = 0

    def apply(self, row_number: Column) -> Column:
        """Return the permuted position of a row number."""
        return self._walk(row_number, self._round, range(FEISTEL_ROUNDS))

    def invert(self, position: Column) -> Column:
        """Return the original row number for a permuted position."""
        return self._walk(position, self._undo_round, range(FEISTEL_ROUNDS)[::-1])

    @property
    def _grid(self) -> tuple[int, int]:
        height = isqrt(max(self.size - 1, 0)) + 1
        return height, max(-(-self.size // height), 1)

    def _round(self, value: Column, round_index: Column) -> Column:
        height, width = self._grid
        left, right = _divmod(value, width)
        return right * height + pmod(left + self._noise(right, round_index), height)

    def _undo_round(self, value: Column, round_index: Column) -> Column:
        height, width = self._grid
        right, mixed = _divmod(value, height)
        return pmod(mixed - self._noise(right, round_index), height) * width + right

    def _noise(self, half: Column, round_index: Column) -> Column:
        return pmod(
            xxhash64(lit(self.seed).cast("long"), round_index, half), self._grid[0]
        )

    def _walk(
        self, start: Column, round_fn: Callable[[Column, Column], Column], rounds: range
    ) -> Column:
        def apply_rounds(value: Column) -> Column:
            return aggregate(lit(list(rounds)), value, round_fn)

        def advance_cycle(value: Column, _: Column) -> Column:
            return when(value < self.size, value).otherwise(apply_rounds(value))

        # Cycle walking never revisits an out-of-range value, so their count bounds the steps.
        height, width = self._grid
        initial = apply_rounds(start.cast("long"))
        max_steps = when(initial < self.size, 0).otherwise(height * width - self.size)
        return aggregate(array_repeat(lit(True), max_steps), initial, advance_cycle)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key_columns: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add `shard` and `slot` (position within the shard), replacing any columns of those names.

    Slots are consecutive from 0, and shard sizes differ by at most one row. The result depends on
    the data and the seed, not on the input partitioning. Rows with null or duplicate keys each get
    their own slot. Empty input returns an empty DataFrame.
    """
    if num_shards < 1:
        raise ValueError(f"cannot deal rows into {num_shards} shards")
    numbered_df, row_count = assign_row_numbers(df, key_columns)
    position = FeistelPermutation(row_count, seed).apply(col("number"))
    slot, shard = _divmod(col("position"), num_shards)
    passthrough_columns = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return numbered_df.select("row", position.alias("position")).select(
        *[col("row")[name].alias(name) for name in passthrough_columns],
        shard.cast("int").alias("shard"),
        slot.alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write each shard to a new `shard=N` directory, sorted by slot across files in name order.

    Multiple tasks can write each shard, so the shard count does not limit parallelism.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _divmod(value: Column, divisor: int) -> tuple[Column, Column]:
    return call_function("div", value, lit(divisor)), value % divisor
