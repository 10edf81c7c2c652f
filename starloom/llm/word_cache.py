"""Encode text word by word, so that repeated words only need a cache lookup."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.batches import flatten, unflatten

MAX_WORDS = 1_500_000
MAX_BYTES = 80 << 20


class WordCache:
    """Encodes text by concatenating per-word encodings, backed by a bounded cache.

    `split_fn` takes UTF-8 bytes and returns a mask of word starts for every byte after the first.
    `encode_fn` maps an array of those words to an array of binary values.
    """

    def __init__(
        self,
        split_fn: Callable[[np.ndarray], np.ndarray],
        encode_fn: Callable[[pa.Array], pa.Array],
    ) -> None:
        self._cuts = split_fn
        self._encode = encode_fn
        self._words = self._codes = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each non-null text as one binary value."""
        content, text_offsets = flatten(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = self._cuts(content)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = unflatten(content, word_offsets).dictionary_encode()
        encodings, encoding_offsets = flatten(
            self._look_up(words.dictionary).take(words.indices)
        )
        return unflatten(
            encodings, encoding_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        # Build the hash table from the batch's words, which uses less memory than the whole cache.
        matches = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_misses] = len(self._words) + np.arange(
                len(cache_misses)
            )
            new_words = distinct_words.take(cache_misses)
            new_encodings = self._encode(new_words)
            self._words = pa.concat_arrays([self._words, new_words])
            self._codes = pa.concat_arrays([self._codes, new_encodings])
        encodings = self._codes.take(cache_indices)
        # Frequent words tend to be cached early, so evict the newest entries first.
        while (
            len(self._words) > MAX_WORDS
            or self._words.nbytes + self._codes.nbytes > MAX_BYTES
        ):
            new_size = len(self._words) * 3 // 4
            self._words, self._codes = self._words[:new_size], self._codes[:new_size]
        return encodings
