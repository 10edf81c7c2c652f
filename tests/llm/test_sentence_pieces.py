"""Tests for the vectorised SentencePiece implementation against the `sentencepiece` library."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starloom.llm import sentence_pieces
from starloom.llm.queries import PIECE_VOCABULARY, piece_round_trip
from starloom.llm.tokens import vocabulary_path
from tests.llm.corpus import unpack_token_ids, documents, make_edge_case_rows
from tests.support import assert_rows_equal, make_df, read_source_records

_FRAGMENTS = [*" ▁\n\t.-=*aeinrst1é語🙂\x00�", " " * 7, "the", "<s>", "<0x41>", "<unk>"]
_TEXTS = st.lists(st.sampled_from(_FRAGMENTS), max_size=60).map("".join) | st.text()


@pytest.fixture(scope="module")
def model_path():
    return vocabulary_path(PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def model(model_path):
    return sentence_pieces.PieceModel(model_path.read_bytes())


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(
        model_file=str(model_path), add_bos=True, add_eos=True
    )


def round_trip_with_sentencepiece(processor, text):
    ids = processor.encode(text or "")
    return np.array(ids, "<u4").tobytes(), processor.decode(ids)


@settings(deadline=None, max_examples=400, database=None)
@given(st.lists(_TEXTS, min_size=1, max_size=5))
def test_round_trip_matches_sentencepiece_for_arbitrary_text(model, library, texts):
    encoded = model.encode(pa.array(texts))
    actual = list(zip(encoded.to_pylist(), model.decode(encoded)))
    assert actual == [round_trip_with_sentencepiece(library, text) for text in texts]


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.lists(
        st.integers(3, 300) | st.integers(3, 31_999) | st.sampled_from([0, 28_705])
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(model, library, ids):
    ids = [1, *ids, 2]
    assert model.decode(pa.array([np.array(ids, "<u4").tobytes()])) == [
        library.decode(ids)
    ]


@pytest.mark.parametrize("unit", [" ", "a", "ab", "=-", "theretion", "語é"])
@pytest.mark.parametrize("length", [sentence_pieces.LONG_WORD_THRESHOLD - 1, 20_001])
def test_long_word_merge_order_matches_sentencepiece(model, library, unit, length):
    text = (unit * length)[:length]
    assert unpack_token_ids(
        model.encode(pa.array([text]))[0].as_py()
    ) == library.encode(text)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_dataframe_round_trip_matches_sentencepiece(spark, model_path, library, rows):
    encoded_df = sentence_pieces.encode(documents(spark, rows), model_path)
    expected = [
        (doc_id, *round_trip_with_sentencepiece(library, text)) for doc_id, text in rows
    ]
    assert_rows_equal(sentence_pieces.decode(encoded_df, model_path), expected)


def test_null_ids_decode_to_empty_string(spark, model_path):
    encoded_df = make_df(spark, "doc_id long, ids binary", [(1, None)])
    assert_rows_equal(sentence_pieces.decode(encoded_df, model_path), [(1, b"", "")])


def test_sample_data_digests_match_sentencepiece(spark, sample_dir, library):
    expected = [
        (
            row["doc_id"],
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for row in read_source_records(sample_dir, "documents")
        for ids, text in [round_trip_with_sentencepiece(library, row["text"])]
    ]
    assert_rows_equal(piece_round_trip(spark, sample_dir), expected)
