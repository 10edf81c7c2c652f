"""Tokenise documents using a vocabulary file from the `tokenizers` library.

This package stores each token id sequence as one binary value of little-endian unsigned 32-bit
integers. Spark can slice, checksum and store it without iterating over the ids, and
`numpy.frombuffer` can read it directly.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_function, lit, octet_length
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from starloom.llm.batches import Batches, split_batches_by_bytes, flatten, unflatten
from starloom.llm.word_cache import WordCache

ID = np.dtype("<u4")

_BATCH_BYTES = 9 << 20
_WORDS_PER_CALL = 256

# With this split pattern and these normalisers, tokenisation never crosses a `_word_starts`
# boundary, so words can be encoded independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Latin and Cyrillic letters that are unchanged by NFC and remain single letters when lowercased.
_PLAIN_WORD = r"^[ \n][A-Za-zÀ-ÖØ-öø-įı-žЀ-џ]+$"


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def count_ids(ids_column: str) -> Column:
    """Return the number of token ids in each value of a binary column."""
    return call_function("div", octet_length(ids_column), lit(ID.itemsize))


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes text without adding the tokenizer's special tokens, then appends `end_id`."""

    definition: Broadcast[str]
    end_id: int

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str | Path, end_id: int
    ) -> DocumentEncoder:
        """Load and broadcast a tokenizer JSON file, which only needs to exist on the driver."""
        return cls(
            spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8")), end_id
        )

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the `doc_id`s, flattened token ids and document offsets for each batch."""
        encode = _get_text_encoder(self.definition.value)
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            token_ids, offsets = flatten(encode(batch["text"]), ID)
            terminated_ids = np.insert(token_ids, offsets[1:], self.end_id)
            yield batch["doc_id"], terminated_ids, offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def _get_text_encoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    """Return a text encoder that is reused across tasks, along with its word cache."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _supports_per_word_encoding(json.loads(definition)):
        return WordCache(_word_starts, _WordEncoder(tokenizer).encode).encode
    return partial(_encode_texts, tokenizer)


def _supports_per_word_encoding(config: dict) -> bool:
    normaliser = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    steps = pre_tokenizer.get("pretokenizers", [])
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        normaliser.get("normalizers") == _WORD_NORMALISERS
        and [step.get("pattern") for step in steps] == [{"Regex": _WORD_PATTERN}, None]
        and (steps[0]["behavior"], steps[0]["invert"]) == ("Removed", True)
        and not any(
            token.isalpha() or set(token) & set(" \n.,") for token in added_tokens
        )
        and bool(config["model"].get("end_of_word_suffix"))
    )


def _word_starts(content: np.ndarray) -> np.ndarray:
    """Return a mask of word boundaries: spaces, newlines, and full stops or commas after a-z."""
    previous, current = content[:-1], content[1:]
    follows_letter = (previous >= ord("a")) & (previous <= ord("z"))
    is_punctuation = (current == ord(".")) | (current == ord(","))
    return (
        (current == ord(" "))
        | (current == ord("\n"))
        | (is_punctuation & follows_letter)
    )


class _WordEncoder:
    """Batch-encodes words matching `_PLAIN_WORD` and splits the ids at end-of-word tokens.

    The split pattern would leave these words intact, so a whitespace split is used instead.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._of_plain_words = Tokenizer(tokenizer.model)
        self._of_plain_words.normalizer = normalizers.Lowercase()
        steps = [pre_tokenizers.WhitespaceSplit(), tokenizer.pre_tokenizer[1]]
        self._of_plain_words.pre_tokenizer = pre_tokenizers.Sequence(steps)
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [id_ for token, id_ in vocabulary.items() if token.endswith(suffix)]
        ] = True

    def encode(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words.view(pa.large_string()), _PLAIN_WORD)
        plain_words = words.filter(is_plain)
        encoded = [_encode_texts(self._tokenizer, words.filter(pc.invert(is_plain)))]
        for start in range(0, len(plain_words), _WORDS_PER_CALL):
            encoded.append(
                self._encode_plain(plain_words[start : start + _WORDS_PER_CALL])
            )
        order = np.argsort(is_plain.to_numpy(zero_copy_only=False), kind="stable")
        return pa.concat_arrays(encoded).take(np.argsort(order))

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        token_ids = _encode_text(self._of_plain_words, flatten(words)[0].tobytes())
        end_offsets = np.flatnonzero(self._ends_word[token_ids]) + 1
        if len(end_offsets) != len(words):
            return _encode_texts(self._tokenizer, words)
        return unflatten(token_ids, np.append(0, end_offsets))


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    contents = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return pa.array(
        [_encode_text(tokenizer, text).tobytes() for text in contents],
        pa.large_binary(),
    )


def _encode_text(tokenizer: Tokenizer, content: bytes) -> np.ndarray:
    text = content.decode(errors="replace")
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID
    )
