"""Bloom filters that drop rows at scan time so a downstream join does not shuffle them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    expr,
    map_from_entries,
    shiftright,
    struct,
    try_element_at,
)

from starloom.operators.conform import quoted

# Maximum number of (word index, bitmask) rows in the filter, regardless of the number of keys.
FILTER_WORDS = 1 << 22

# At this many keys, the false positive rate is about 10%.
MAX_USEFUL_KEYS = 12 * FILTER_WORDS

# A packed filter stores up to 2**_PACKING_BITS words per row.
_PACKING_BITS = 6


def prefilter(df: DataFrame, keys_df: DataFrame, *on: str) -> DataFrame:
    """Return all rows that match `keys_df` in the `on` columns, plus a few false positives.

    The key columns must have the same types on both sides, and matching is null-safe. This uses a
    blocked Bloom filter: each key's hash selects one 64-bit word and two bits within it.
    """
    word_index, mask = _word_and_bits(*on)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def packed_prefilter(df: DataFrame, keys_df: DataFrame, *on: str) -> DataFrame:
    """Return the same rows as `prefilter`, using a compact filter suited to millions of keys.

    An extra shuffle packs the filter into fewer rows, so even a full filter takes about 50 MB.
    """
    word_index, mask = _word_and_bits(*on)
    word_index = word_index.cast("int")
    packed_filter = (
        keys_df.groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
        .groupBy(shiftright("_word", _PACKING_BITS).alias("_pack"))
        .agg(map_from_entries(collect_list(struct("_word", "_bits"))).alias("_words"))
    )
    in_pack = shiftright(word_index, _PACKING_BITS) == col("_pack")
    might_contain = in_pack & (
        mask.bitwiseAND(try_element_at("_words", word_index)) == mask
    )
    return df.join(broadcast(packed_filter), might_contain, "left_semi")


def _word_and_bits(*on: str) -> tuple[Column, Column]:
    digest = f"xxhash64({', '.join(map(quoted, on))})"
    word_index = expr(f"pmod(shiftright({digest}, 12), {FILTER_WORDS})")
    mask = expr(
        f"shiftleft(1L, int({digest} & 63)) | shiftleft(1L, int(({digest} >> 6) & 63))"
    )
    return word_index, mask
