"""An adaptive context-mixing range coder for blocks of token ids.

Every block starts from a fresh model and can be decoded independently. The block layout is:

    2 bytes   token count              (all three header fields are little-endian)
    2 bytes   compressed alphabet size in bytes
    4 bytes   CRC-32 of the token ids
    alphabet  the distinct ids, delta-encoded, split into four byte planes and deflated
    code      one big-endian integer inside the final interval of the range coder

Coding is sequential within a block, so it is vectorised across blocks, one per array lane.
All arithmetic is on integers, which makes the format platform-independent.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence

import numpy as np

from starloom.llm.batches import sizes_to_offsets
from starloom.llm.tokens import ID

BLOCK_IDS = 4096

_HEADER = struct.Struct("<HHI")

# The range has 62 bits, which leaves room for a carry, and is renormalised 32 bits at a time.
_RANGE_BITS, _WORD_BITS = 62, 32
_LOW_BITS = _RANGE_BITS - _WORD_BITS

_COUNT_SHIFT = 6
_LEARNING_SHIFT = 5
_WEIGHT_UPDATE_INTERVAL = 5
_MAX_WEIGHT = 1 << 24
_PAIR_SLOTS = 2048


class CorruptBlockError(ValueError):
    """Raised when a block is malformed or fails checksum validation."""


class _ContextMixer:
    """Models each lane's next-symbol distribution as a weighted sum of three predictions.

    Order 0 uses the running symbol counts, refreshed at increasing intervals. Orders 1 and 2 each
    predict the symbol that last followed the same one- or two-symbol context, and add a weight to
    its frequency. Each weight tracks its order's hit rate. Each order has a second weight, used
    when both predictions agree or order 2 was correct on the previous step.
    """

    def __init__(self, symbols: np.ndarray, alphabet_sizes: np.ndarray) -> None:
        """`symbols` has shape (steps, lanes). Only rows before the current step are read."""
        lanes = np.arange(len(alphabet_sizes))
        width = alphabet_sizes.max() + 1
        self._symbols = symbols
        self._counted = 0
        self._next_count = 0
        self._counts = (np.arange(width) < alphabet_sizes[:, None]).astype(np.int32)
        self._lane_cells = lanes * width
        self._lane_pairs = self._counts.size + lanes * (_PAIR_SLOTS + width)
        self._pair_offsets = np.arange(width) * 1265 % _PAIR_SLOTS
        self._followers = np.zeros(self._lane_pairs[-1] + _PAIR_SLOTS + width, np.int16)
        self._contexts = np.stack([self._lane_cells, self._lane_pairs])
        self._after_one, self._after_two = self._contexts
        self._pair_row = self._lane_pairs
        self._hits = np.zeros((2, len(lanes)), bool)
        self._lane_levels = np.stack([lanes, lanes + len(lanes)]) * 2
        self._all_weights = np.tile(alphabet_sizes, 2).repeat(2)

    def predict(self, step: int) -> np.ndarray:
        """Mix the predictions for a step and return the total frequency per lane."""
        if step == self._next_count:
            self._count_up_to(step)
        self._learns = step % _WEIGHT_UPDATE_INTERVAL == 0
        self._guesses = predictions = self._followers.take(self._contexts).astype(
            np.int64
        )
        self._levels = self._lane_levels + (
            (predictions[0] == predictions[1]) | self._hits[1]
        )
        self._weights = weights = self._all_weights.take(self._levels)
        self._total = self._count_total + weights[0] + weights[1]
        return self._total

    def symbol_at(self, target: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains the cumulative frequency `target`."""
        if self._symbol_of_count is None:
            symbols = np.tile(
                np.arange(self._counts.shape[1], dtype=np.int16), len(self._counts)
            )
            self._symbol_of_count = symbols.repeat(self._counts.ravel())
            self._lane_counts = sizes_to_offsets(self._count_total >> _COUNT_SHIFT)[:-1]
        # Subtract the prediction weight below the target to get an order-0 cumulative frequency.
        predictions = self._guesses
        weights = self._weights
        distances = target - self._starts.take(self._lane_cells + predictions).astype(
            np.int64
        )
        clipped_weights = np.minimum(distances, weights)
        combined_weight = np.minimum(
            np.minimum(distances[0], distances[1]), weights[0] + weights[1]
        )
        weight_below = np.maximum(
            np.maximum(clipped_weights[0], clipped_weights[1]), combined_weight
        )
        count = np.minimum(target - weight_below, target) >> _COUNT_SHIFT
        return self._symbol_of_count.take(self._lane_counts + count)

    def accept(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol's interval start and frequency, and update the model."""
        self._followers[self._after_one] = self._followers[self._after_two] = symbol
        symbol = symbol.astype(np.int64)
        weights = self._weights
        flat_index = np.add(self._lane_cells, symbol, self._after_one)
        np.add(self._pair_row, symbol, self._after_two)
        self._pair_row = self._lane_pairs + self._pair_offsets.take(symbol)

        self._hits = self._guesses == symbol
        weights_below = weights * (self._guesses < symbol)
        hit_weights = weights * self._hits
        order0_start = self._starts.take(flat_index)
        start = weights_below[0] + weights_below[1] + order0_start
        frequency = (
            hit_weights[0]
            + hit_weights[1]
            + (self._ends.take(flat_index) - order0_start)
        )
        if self._learns:
            target_weights = self._hits * np.minimum(self._total, _MAX_WEIGHT)
            self._all_weights[self._levels] = weights + (
                (target_weights - weights) >> _LEARNING_SHIFT
            )
        return start, frequency

    def _count_up_to(self, step: int) -> None:
        for chunk_start in range(self._counted, step, 512):
            flat_indices = (
                self._symbols[chunk_start : min(chunk_start + 512, step)].T
                + self._lane_cells[:, None]
            )
            np.add.at(self._counts.reshape(-1), flat_indices.ravel(), np.int32(1))
        self._counted, self._next_count = step, max(2 * step, 128)
        starts = (
            self._counts.cumsum(axis=1, dtype=np.int32) - self._counts
        ) << _COUNT_SHIFT
        self._starts, self._count_total = starts.ravel(), starts[:, -1].astype(np.int64)
        self._ends = self._starts[1:]
        self._symbol_of_count = None


def encode_blocks(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """Encode one or more arrays of 1 to `BLOCK_IDS` token ids, each independently of the others."""
    lane_count = len(blocks)
    sizes = np.array([len(block) for block in blocks])
    symbols, alphabets = _to_symbols(blocks)
    model = _ContextMixer(symbols, np.array([len(alphabet) for alphabet in alphabets]))
    low = np.zeros(lane_count, np.int64)
    span = np.full(lane_count, 1 << _RANGE_BITS)
    words = np.empty(symbols.size, np.int64)
    next_word = np.arange(lane_count)
    lanes_by_last_step = {
        size - 1: np.flatnonzero(sizes == size) for size in set(sizes.tolist())
    }
    codes = [b""] * lane_count
    for step, symbol in enumerate(symbols):
        scale = span // model.predict(step)
        start, frequency = model.accept(symbol)
        low += scale * start
        span = scale * frequency
        (renorm_lanes,) = (span < 1 << _LOW_BITS).nonzero()
        renorm_low = low[renorm_lanes]
        write_pos = next_word[renorm_lanes]
        words[write_pos], next_word[renorm_lanes] = (
            renorm_low >> _LOW_BITS,
            write_pos + lane_count,
        )
        low[renorm_lanes] = (renorm_low & ((1 << _LOW_BITS) - 1)) << _WORD_BITS
        span[renorm_lanes] <<= _WORD_BITS
        for lane in lanes_by_last_step.get(step, ()):
            codes[lane] = _propagate_carries(
                words[lane : next_word[lane] : lane_count], int(low[lane])
            )
    return list(map(_serialise_block, blocks, alphabets, codes))


def decode_blocks(coded: Sequence[bytes]) -> list[np.ndarray]:
    """Decode one or more blocks to ids. Raises `CorruptBlockError` if any fails its checksum."""
    sizes, checksums, alphabets, codes = zip(*map(_deserialise_block, coded))
    symbols = np.empty((max(sizes), len(coded)), np.int16)
    model = _ContextMixer(symbols, np.array([len(alphabet) for alphabet in alphabets]))
    words = np.concatenate(codes, dtype=np.int64)
    offsets = sizes_to_offsets([len(code) for code in codes])[:-1]
    value = words[offsets] << _WORD_BITS | words[offsets + 1]
    next_word = offsets + 2
    span = np.full(len(coded), 1 << _RANGE_BITS)
    for step in range(len(symbols)):
        total = model.predict(step)
        scale = span // total
        # Only a corrupt or exhausted lane can point outside the distribution.
        symbols[step] = symbol = model.symbol_at(value // scale % total)
        start, frequency = model.accept(symbol)
        value -= scale * start
        span = scale * frequency
        (renorm_lanes,) = (span < 1 << _LOW_BITS).nonzero()
        read_pos = next_word[renorm_lanes]
        value[renorm_lanes] = value[renorm_lanes] << _WORD_BITS | words.take(
            read_pos, mode="clip"
        )
        next_word[renorm_lanes] = read_pos + 1
        span[renorm_lanes] <<= _WORD_BITS
    blocks = [
        ids.take(lane[:size]) for ids, lane, size in zip(alphabets, symbols.T, sizes)
    ]
    if tuple(map(zlib.crc32, blocks)) != checksums:
        raise CorruptBlockError("a block's ids do not match their checksum")
    return blocks


def _to_symbols(blocks: Sequence[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Dictionary-encode each block. Return the indices (a column per block) and sorted alphabets."""
    symbols = np.zeros((len(blocks), max(map(len, blocks))), np.int16)
    id_to_symbol = np.empty(max(int(block.max()) for block in blocks) + 1, np.int16)
    alphabets = []
    for row, block in zip(symbols, blocks):
        sorted_ids = np.sort(block)
        alphabets.append(sorted_ids[np.append(True, sorted_ids[1:] != sorted_ids[:-1])])
        id_to_symbol[alphabets[-1]] = np.arange(len(alphabets[-1]))
        row[: len(block)] = id_to_symbol.take(block)
    return np.ascontiguousarray(symbols.T), alphabets


def _propagate_carries(words: np.ndarray, low: int) -> bytes:
    """Combine `words` and the final `low` into one big-endian integer, propagating carries."""
    digits = int.from_bytes(words.astype(">u4").tobytes(), "big")
    carries = int.from_bytes((words >> _WORD_BITS).astype(">u4").tobytes(), "big")
    number = ((digits + (carries << _WORD_BITS)) << _RANGE_BITS) + low
    return number.to_bytes(4 * len(words) + 8, "big")


def _serialise_block(block: np.ndarray, alphabet: np.ndarray, code: bytes) -> bytes:
    deltas = np.diff(alphabet, prepend=0).astype(ID)
    compressed = zlib.compress(
        deltas.view(np.uint8).reshape(-1, ID.itemsize).T.tobytes(), 1
    )
    checksum = zlib.crc32(np.ascontiguousarray(block, ID))
    return _HEADER.pack(len(block), len(compressed), checksum) + compressed + code


def _deserialise_block(coded: bytes) -> tuple[int, int, np.ndarray, np.ndarray]:
    try:
        size, compressed_size, checksum = _HEADER.unpack_from(coded)
        code_start = _HEADER.size + compressed_size
        planes = np.frombuffer(
            zlib.decompress(coded[_HEADER.size : code_start]), np.uint8
        )
        deltas = planes.reshape(ID.itemsize, -1).T.ravel().view(ID)
        code = np.frombuffer(coded, ">u4", offset=code_start)
    except (struct.error, zlib.error, ValueError) as error:
        raise CorruptBlockError(f"a block cannot be read: {error}") from error
    if not 0 < len(deltas) <= size <= BLOCK_IDS or len(code) < 2:
        raise CorruptBlockError("a block's sizes contradict each other")
    return size, checksum, deltas.cumsum(dtype=ID), code
