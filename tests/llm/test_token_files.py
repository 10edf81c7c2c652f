"""Tests for the range coder and range-coded token files, including simulated block corruption."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import expr

from starloom.llm import token_files
from starloom.llm.queries import token_file_contents
from starloom.llm.range_coder import (
    BLOCK_IDS,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from tests import support
from tests.llm.corpus import unpack_token_ids, documents, make_edge_case_rows

_RNG = np.random.default_rng(0)
_BLOCKS = [
    np.array([7]),
    np.zeros(BLOCK_IDS),
    np.arange(BLOCK_IDS) * 100,
    _RNG.integers(50_000, size=BLOCK_IDS),
    _RNG.zipf(1.3, 3000) % 1_000_000,
    np.append(np.full(3000, 5), _RNG.integers(9, size=BLOCK_IDS - 3000)),
]


def encode(blocks):
    return encode_blocks([np.array(block, "<u4") for block in blocks])


def bits_per_id(block):
    return 8 * len(encode([block])[0]) / len(block)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 3) | st.integers(0, 10**6), min_size=1), min_size=1
    )
)
def test_arbitrary_blocks_round_trip(blocks):
    assert [block.tolist() for block in decode_blocks(encode(blocks))] == blocks


def test_blocks_are_encoded_and_decoded_independently():
    encoded = encode(_BLOCKS)
    assert encode(_BLOCKS[4::-4]) == encoded[4::-4]
    for decoded, block in zip(decode_blocks(encoded[::-1]), _BLOCKS[::-1], strict=True):
        assert np.array_equal(decoded, block)


def test_compresses_patterns_at_each_context_order():
    rng = np.random.default_rng(1)
    skewed = rng.geometric(0.2, 4096)
    cycle = np.tile(rng.permutation(64), 64)
    # Needs order-2 context: each ID has eight possible successors, but each pair has only one.
    pairs = [
        id_
        for a in range(8)
        for b in range(a, 8)
        for id_ in ((a,) if a == b else (a, b))
    ]
    assert bits_per_id(skewed) < 4
    assert bits_per_id(cycle) < 1
    assert bits_per_id(pairs * 64) < 1


def test_decode_rejects_truncated_or_corrupted_blocks():
    (encoded,) = encode([np.random.default_rng(2).integers(300, size=200)])
    bit_flipped = [
        encoded[:i] + bytes([encoded[i] ^ 0x41]) + encoded[i + 1 :]
        for i in range(0, 230, 3)
    ]
    for corrupted in [b"", encoded[:9], encoded[:-41], encoded[:-40], *bit_flipped]:
        with pytest.raises(CorruptBlockError):
            decode_blocks([corrupted])


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_documents_round_trip_in_doc_id_order(
    spark, encoder, library_ids, tmp_path, monkeypatch, rows
):
    monkeypatch.setattr(token_files, "FRAME_IDS", 1000)
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        token_files.write_tokens(documents(spark, rows), encoder, str(tmp_path / "out"))
    actual = token_files.read_tokens(spark, str(tmp_path / "out")).collect()
    actual.sort(key=lambda row: row.start)

    expected = support.sort_rows((doc_id, library_ids(text)) for doc_id, text in rows)
    assert (
        support.sort_rows((row.doc_id, unpack_token_ids(row.ids)) for row in actual)
        == expected
    )
    offsets = accumulate([len(row.ids) // 4 for row in actual], initial=0)
    assert [row.start for row in actual] == list(offsets)[:-1]
    sorted_doc_ids = sorted(
        (doc_id for doc_id, _ in rows), key=lambda i: (i is not None, i)
    )
    tables = [pq.read_table(file) for file in sorted(tmp_path.glob("out/*.parquet"))]
    written_doc_ids = [
        i for table in tables for frame in table["doc_ids"].to_pylist() for i in frame
    ]
    assert written_doc_ids == [row.doc_id for row in actual] == sorted_doc_ids


def test_reading_corrupted_file_raises_checksum_error(spark, encoder, tmp_path):
    token_files.write_tokens(
        documents(spark, make_edge_case_rows()[:5]), encoder, str(tmp_path / "good")
    )
    corrupted_blocks = expr(
        "transform(blocks, block -> overlay(block, X'00000000', 5))"
    )
    frames_df = spark.read.parquet(str(tmp_path / "good"))
    frames_df.withColumn("blocks", corrupted_blocks).write.parquet(
        str(tmp_path / "bad")
    )
    with pytest.raises(PythonException, match="checksum"):
        token_files.read_tokens(spark, str(tmp_path / "bad")).collect()


def test_sample_data_round_trips(spark, sample_dir, library_ids):
    expected, offset = [], 0
    for row in sorted(
        support.read_source_records(sample_dir, "documents"), key=lambda r: r["doc_id"]
    ):
        ids = np.array(library_ids(row["text"], end_id=1), "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    support.assert_rows_equal(token_file_contents(spark, sample_dir), expected)
