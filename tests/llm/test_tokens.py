"""Tests that word-by-word encoding matches full-text encoding by the `tokenizers` library."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm import word_cache
from starloom.llm.tokens import DocumentEncoder, vocabulary_path
from tests.llm.corpus import make_edge_case_rows

_FRAGMENTS = [*" \n\t.,'!sLaé1Σİ́ ᄀ ᅡ語", "'re", "the", "<|endoftext|>"]
_TEXTS = st.lists(st.sampled_from(_FRAGMENTS)).map("".join) | st.text()


def encode(encoder, texts):
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    encoded_batches = encoder.encode([batch])
    return [
        ids[start:end].tolist()
        for _, ids, offsets in encoded_batches
        for start, end in pairwise(offsets)
    ]


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(_TEXTS, max_size=5))
def test_encode_matches_reference_for_arbitrary_text(encoder, library_ids, texts):
    assert encode(encoder, texts) == list(map(library_ids, texts))


def test_encode_matches_reference_for_latin_greek_and_cyrillic(encoder, library_ids):
    texts = [
        f"a {character}b{character} {character}" for character in map(chr, range(0x500))
    ]
    assert encode(encoder, texts) == list(map(library_ids, texts))


def test_word_cache_eviction_does_not_change_token_ids(
    encoder, library_ids, monkeypatch
):
    monkeypatch.setattr(word_cache, "MAX_WORDS", 50)
    for _, text in make_edge_case_rows():
        assert encode(encoder, [text or ""]) == [library_ids(text)]


def test_whitespace_preserving_tokenizer_encodes_full_text(spark):
    path = vocabulary_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(str(path))
    texts = [text or "" for _, text in make_edge_case_rows()]
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 9] for text in texts
    ]
    assert encode(DocumentEncoder.from_file(spark, path, 9), texts) == expected
