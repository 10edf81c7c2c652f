"""Tests for sequence packing by power-of-two decomposition."""

import zlib

import numpy as np
import pytest

from starloom.llm.packing import decompose_lengths, pack, write_buckets
from starloom.llm.queries import packed_sequences
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import assert_rows_equal, settings, read_source_records


def split_into_power_of_two_chunks(ids, max_length):
    """Greedily split token IDs into the largest power-of-two chunks, capped at `max_length`."""
    start = 0
    while start < len(ids):
        length = min(max_length, 1 << ((len(ids) - start).bit_length() - 1))
        yield start, length, np.array(ids[start : start + length], "<u4").tobytes()
        start += length


def test_lengths_match_binary_decomposition():
    doc_indices, lengths = decompose_lengths(np.array([4109, 1, 8192]), 4096)
    assert doc_indices.tolist() == [0, 0, 0, 0, 1, 2, 2]
    assert lengths.tolist() == [4096, 8, 4, 1, 1, 4096, 4096]


def test_packs_each_token_of_edge_case_rows_exactly_once(spark, encoder, library_ids):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        packed_df = pack(documents(spark, make_edge_case_rows()), encoder, 256)
    encoded = [(doc_id, library_ids(text)) for doc_id, text in make_edge_case_rows()]
    expected = [
        (i, len(ids), *chunk)
        for i, ids in encoded
        for chunk in split_into_power_of_two_chunks(ids, 256)
    ]
    assert_rows_equal(
        packed_df.select("doc_id", "doc_tokens", "start", "length", "ids"), expected
    )

    rows = packed_df.orderBy("sequence_id").collect()
    assert [row.sequence_id for row in rows] == list(range(len(expected)))
    sort_keys = [(row.length, row.doc_id is not None, row.doc_id or 0) for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_write_buckets_partitions_by_length(spark, encoder, tmp_path):
    write_buckets(
        pack(documents(spark, [(1, "a b c d"), (2, "")]), encoder),
        str(tmp_path / "out"),
    )
    assert {path.name for path in tmp_path.glob("out/length=*")} == {
        "length=1",
        "length=4",
    }


def test_empty_input_returns_no_sequences(spark, encoder):
    assert pack(documents(spark, []), encoder).collect() == []


def test_max_length_must_be_power_of_two(spark, encoder):
    with pytest.raises(ValueError, match="power of two"):
        pack(documents(spark, []), encoder, 3000)


def test_packs_sample_data_without_losing_tokens(spark, sample_dir, library_ids):
    expected = [
        (row["doc_id"], start, length, zlib.crc32(chunk_bytes), len(ids), 0)
        for row in read_source_records(sample_dir, "documents")
        for ids in [library_ids(row["text"])]
        for start, length, chunk_bytes in split_into_power_of_two_chunks(ids, 4096)
    ]
    assert_rows_equal(packed_sequences(spark, sample_dir).drop("sequence_id"), expected)
