"""Extract n-grams from a batch of texts as flat integer arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.batches import flatten

WORD_BITS = 31

_SPACE = ord(" ")
_BYTE_NORMALISATION_TABLE = np.array(
    [b if b >= 0x80 or chr(b).isalnum() else _SPACE for b in range(256)], np.uint8
)
_BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(1, 8)])
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


def mixed(values: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each value."""
    values = values * _HASH_MULTIPLIER
    return (values ^ values >> 29) * _HASH_MULTIPLIER


class Words:
    """Valid UTF-8 texts tokenised into lowercase, space-terminated words.

    `hashes` and `sizes` have one entry per word, and `bounds` holds each text's offsets into them.
    """

    def __init__(self, texts: pa.Array) -> None:
        content, offsets = flatten(pc.utf8_lower(texts))
        normalised = np.insert(_BYTE_NORMALISATION_TABLE[content], offsets[1:], _SPACE)
        is_word = normalised != _SPACE
        (retained_indices,) = (is_word | np.roll(is_word, 1)).nonzero()
        content = normalised[retained_indices]
        self._byte_bounds = np.searchsorted(
            retained_indices, offsets + np.arange(len(offsets))
        )
        (word_starts,) = np.roll(content == _SPACE, 1).nonzero()
        self.sizes = np.diff(word_starts, append=len(content))
        self.bounds = np.searchsorted(word_starts, self._byte_bounds)

        padded = np.append(np.zeros(7, np.uint8), content)
        positions_in_word = np.arange(len(content)) - word_starts.repeat(self.sizes)
        trailing_windows = np.ndarray(len(content), ">i8", padded, strides=1)
        self._windows = trailing_windows & _BYTE_MASKS.take(
            positions_in_word, mode="clip"
        )
        self.hashes = np.add.reduceat(mixed(self._windows), word_starts)

    def spellings(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the within-word n-gram (up to `order` bytes) ending at each byte, and text offsets."""
        return self._windows & _BYTE_MASKS[order - 1], self._byte_bounds

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bigram ending at each word, packed as two truncated hashes, and text offsets."""
        symbols = self.hashes >> 32 & ((1 << WORD_BITS) - 1)
        return self._previous(symbols) << WORD_BITS | symbols, self.bounds

    def shingles(self, length: int) -> np.ndarray:
        """Hash the shingle of up to `length` words ending at each word, within text boundaries."""
        hashes = self.hashes
        for _ in range(length - 1):
            hashes = mixed(self._previous(hashes)) + self.hashes
        return hashes

    def _previous(self, values: np.ndarray) -> np.ndarray:
        shifted = np.append(0, values)
        shifted[self.bounds] = 0
        return shifted[:-1]
