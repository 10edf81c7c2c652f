"""SentencePiece BPE encoding and decoding, vectorised across all words in a batch.

Symbols are stored in one flat array. Each iteration ranks all adjacent pairs, merges the leftmost
minimum-rank pair of every word and compacts the array. A word leaves the active set once it has no
mergeable pair. The `sentencepiece` library only reads the model file; ids and texts match its output.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from starloom.llm.batches import (
    Batches,
    split_batches_by_bytes,
    sizes_to_offsets,
    flatten,
    map_batches,
    chunk_offsets,
    unflatten,
)
from starloom.llm.documents import select_texts
from starloom.llm.tokens import ID
from starloom.llm.word_cache import WordCache

# Each iteration merges one pair per word, so words with more symbols than this use a heap instead.
LONG_WORD_THRESHOLD = 512

_SPACE_MARK = "▁"
_NO_MERGE = np.iinfo(np.int32).max
_BATCH_BYTES = 4 << 20
_SYMBOLS_PER_BATCH = 1 << 18
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode(documents: DataFrame, model_path: str | Path) -> DataFrame:
    """Tokenize each full text and return `doc_id` and its `ids`, wrapped in BOS and EOS tokens.

    A null or empty text yields only BOS and EOS. Every row is encoded, regardless of its `doc_id`.
    """
    model_broadcast = _broadcast_model(documents, model_path)

    def encode_partition(batches: Batches) -> Iterator[list]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            yield [
                batch["doc_id"],
                load_model(model_broadcast.value).encode(batch["text"]),
            ]

    return map_batches(
        select_texts(documents), encode_partition, "doc_id long, ids binary"
    )


def decode(encoded_df: DataFrame, model_path: str | Path) -> DataFrame:
    """Return `doc_id`, `ids` and the decoded `text`. Null `ids` are treated as empty."""
    model_broadcast = _broadcast_model(encoded_df, model_path)

    def decode_partition(batches: Batches) -> Iterator[list]:
        for batch in split_batches_by_bytes(batches, "ids", _BATCH_BYTES):
            yield [
                batch["doc_id"],
                batch["ids"],
                load_model(model_broadcast.value).decode(batch["ids"]),
            ]

    ids_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(ids, X'') AS ids"
    )
    return map_batches(ids_df, decode_partition, "doc_id long, ids binary, text string")


def round_trip(documents: DataFrame, model_path: str | Path) -> DataFrame:
    """Encode and decode in a single pass, using one Python worker per task instead of two."""
    model_broadcast = _broadcast_model(documents, model_path)

    def round_trip_partition(batches: Batches) -> Iterator[list]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            model = load_model(model_broadcast.value)
            ids = model.encode(batch["text"])
            yield [batch["doc_id"], ids, model.decode(ids)]

    return map_batches(
        select_texts(documents),
        round_trip_partition,
        "doc_id long, ids binary, text string",
    )


class PieceModel:
    """A BPE model with byte fallback and no normalisation other than adding a leading space.

    A symbol is a piece id or, for an out-of-vocabulary character, its code point plus `size`.
    """

    def __init__(self, serialized: bytes) -> None:
        model = SentencePieceProcessor(model_proto=serialized)
        self.size = len(model)
        self.begin_id = model.bos_id()
        self.end_id = model.eos_id()
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], ID
        )
        piece_texts = [
            model.id_to_piece(id_).replace(_SPACE_MARK, " ") for id_ in range(self.size)
        ]
        surfaces = {id_: b"" for id_ in range(self.size) if model.is_control(id_)}
        surfaces |= {int(id_): bytes([byte]) for byte, id_ in enumerate(self._byte_ids)}
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        vocab = {
            text: id_ for id_, text in enumerate(piece_texts) if id_ not in surfaces
        }
        surfaces |= {id_: text.encode() for text, id_ in vocab.items()}
        self._surfaces = pa.array(
            [surfaces[id_] for id_ in range(self.size)], pa.large_binary()
        )
        self._starts_word = np.array([text.startswith(" ") for text in piece_texts])

        self._symbol_of = np.arange(self.size, self.size + 0x110000, dtype=np.int32)
        characters = [text for text in vocab if len(text) == 1]
        self._symbol_of[list(map(ord, characters))] = [
            vocab[text] for text in characters
        ]
        self._merges = {
            vocab[text[:split]] << 32 | vocab[text[split:]]: id_
            for text, id_ in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        }
        # In `_merged` and `_rank`, index -1 is the sentinel for a pair with no merge rule.
        self._pairs = pd.Index(list(self._merges))
        self._merged = np.array([*self._merges.values(), -1])
        costs = [-model.get_score(id_) for id_ in range(self.size)]
        self._rank = np.append(
            np.unique(costs, return_inverse=True)[1], _NO_MERGE
        ).astype(np.int32)
        self._words = WordCache(_word_starts, self._encode_words)

        probe = " Two  unremarkable ﬁelds\n\U0010fffd "
        probe_ids = np.frombuffer(self.encode(pa.array([probe]))[0].as_py(), ID)[
            1:-1
        ].tolist()
        if probe_ids != model.encode(probe) or any(
            " " in text.lstrip(" ") for text in vocab
        ):
            raise ValueError(
                "not a byte-pair model with byte fallback and no normalisation"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each non-null text as token ids, wrapped in BOS and EOS tokens."""
        content, offsets = flatten(pc.replace_substring(texts, _SPACE_MARK, " "))
        is_nonempty = np.diff(offsets) > 0
        prefixed = np.insert(content, offsets[:-1][is_nonempty], ord(" "))
        encoded = self._words.encode(
            unflatten(prefixed, offsets + sizes_to_offsets(is_nonempty))
        )
        ids, offsets = flatten(encoded, ID)
        special_ids = np.tile([self.begin_id, self.end_id], len(texts))
        wrapped_ids = np.insert(ids, offsets.repeat(2)[1:-1], special_ids)
        return unflatten(wrapped_ids, offsets + 2 * np.arange(len(offsets)))

    def decode(self, encoded: pa.Array) -> list[str]:
        """Decode each id sequence to text, replacing each invalid UTF-8 byte with U+FFFD."""
        ids, id_offsets = flatten(encoded, ID)
        content, piece_offsets = flatten(self._surfaces.take(ids))
        offsets = piece_offsets[id_offsets]
        starts, ends = offsets[:-1].copy(), offsets[1:]
        nonempty = np.flatnonzero(starts < ends)
        first_pieces = (
            np.searchsorted(piece_offsets, starts[nonempty], side="right") - 1
        )
        starts[nonempty] += self._starts_word[ids[first_pieces]]
        return [
            _decode_utf8(content[start:end].tobytes())
            for start, end in zip(starts, ends)
        ]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        sizes = np.fromiter(map(len, texts), np.int64)
        encoded = []
        for start, end in pairwise(chunk_offsets(sizes, _SYMBOLS_PER_BATCH)):
            code_points = np.frombuffer(
                "".join(texts[start:end]).encode("utf-32-le"), "<u4"
            )
            symbols = self._symbol_of[code_points]
            offsets = sizes_to_offsets(sizes[start:end])
            self._merge(symbols, offsets)
            encoded.append(self._as_ids(symbols, offsets))
        return pa.concat_arrays(encoded)

    def _merge(self, buffer: np.ndarray, offsets: np.ndarray) -> None:
        """Apply BPE merges to each word in place, setting each merged pair's right symbol to -1."""
        sizes = np.diff(offsets)
        for word_index in np.flatnonzero(sizes > LONG_WORD_THRESHOLD):
            span = slice(offsets[word_index], offsets[word_index + 1])
            buffer[span] = self._merge_long_word(buffer[span].tolist())
        positions = np.flatnonzero((sizes <= LONG_WORD_THRESHOLD).repeat(sizes))
        sizes = sizes[sizes <= LONG_WORD_THRESHOLD]
        while len(sizes):
            symbols = buffer[positions].astype(np.int64)
            offsets = sizes_to_offsets(sizes)
            merged = self._merged[
                self._pairs.get_indexer(symbols << 32 | np.roll(symbols, -1))
            ]
            merged[offsets[1:] - 1] = -1
            # Pack the position into the low bits so that rank ties resolve to the leftmost pair.
            rank_keys = self._rank[merged].astype(np.int64) << 32 | np.arange(
                len(positions)
            )
            best_keys = np.minimum.reduceat(rank_keys, offsets[:-1])
            has_merge = best_keys >> 32 != _NO_MERGE
            left = best_keys[has_merge] & 0xFFFFFFFF
            buffer[positions[left]], buffer[positions[left + 1]] = merged[left], -1
            is_active = has_merge.repeat(sizes)
            is_active[left + 1] = False
            positions = positions[is_active]
            sizes = sizes[has_merge] - 1

    def _merge_long_word(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges in the same order as `_merge`, using a heap to avoid quadratic time."""
        end = len(symbols)
        prev_index = list(range(-1, end))
        next_index = list(range(1, end + 1))
        heap = []

        def lookup_merge(left: int) -> int | None:
            if left < 0 or next_index[left] == end:
                return None
            return self._merges.get(symbols[left] << 32 | symbols[next_index[left]])

        def push_candidate(left: int) -> None:
            if (piece := lookup_merge(left)) is not None:
                heapq.heappush(heap, (int(self._rank[piece]), left, piece))

        for left in range(end):
            push_candidate(left)
        while heap:
            _, left, piece = heapq.heappop(heap)
            if lookup_merge(left) == piece:
                right = next_index[left]
                symbols[left], symbols[right] = piece, -1
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left])
                push_candidate(left)
        return symbols

    def _as_ids(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return each word's ids, using UTF-8 byte fallback for out-of-vocabulary characters."""
        is_oov = symbols >= self.size
        code_points = (symbols[is_oov] - self.size).astype("<u4")
        id_counts = (symbols >= 0).astype(np.int64)
        id_counts[is_oov] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        utf8_bytes = code_points.tobytes().decode("utf-32-le").encode()
        ids = symbols.repeat(id_counts).astype(ID)
        ids[is_oov.repeat(id_counts)] = self._byte_ids[
            np.frombuffer(utf8_bytes, np.uint8)
        ]
        return unflatten(ids, sizes_to_offsets(id_counts)[offsets])


@lru_cache(maxsize=1)
def load_model(serialized: bytes) -> PieceModel:
    """Load a model from the bytes of a model file, caching it across tasks."""
    return PieceModel(serialized)


def _broadcast_model(df: DataFrame, model_path: str | Path) -> Broadcast[bytes]:
    """Validate that the model type is supported, then broadcast it to the executors."""
    serialized = Path(model_path).read_bytes()
    load_model(serialized)
    return df.sparkSession.sparkContext.broadcast(serialized)


def _word_starts(content: np.ndarray) -> np.ndarray:
    """Mark the start of each run of spaces. Splitting there is safe: pieces only have leading spaces."""
    is_space = content == ord(" ")
    return is_space[1:] & ~is_space[:-1]


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", content.decode(errors="surrogateescape"))
