"""Tests for exact deduplication using content-defined chunking."""

import duckdb
import pytest
from pyspark.sql.functions import length

from starloom.catalog import get_query_sql
from starloom.llm import exact_dedup
from starloom.llm.documents import read_table
from starloom.llm.queries import exact_copies
from starloom.operators import sizes
from starloom.sources.scratch import materialize
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    settings,
    get_shuffle_file_sizes,
)

_LONG_TEXT = prose(300, 4000)
_ROWS = [
    *make_edge_case_rows(),
    *[(1000 + i, _LONG_TEXT) for i in range(40)],
    (2000, _LONG_TEXT + " "),
    (2001, _LONG_TEXT[:9000] + _LONG_TEXT[9000:].replace("a", "b", 1)),
    (2002, "ONE"),
    *[(None, "only ever without an id")] * 2,
]


def run_reference_sql(df):
    with duckdb.connect() as connection:
        connection.register("documents", df.select("doc_id", "text").toArrow())
        return connection.sql(get_query_sql(exact_copies)).fetchall()


def collect_chunks(spark, texts):
    rows = exact_dedup.split_into_chunks(
        documents(spark, list(enumerate(texts)))
    ).collect()
    return [list(map(bytes, row.chunks)) for row in sorted(rows)]


@pytest.mark.parametrize("rows", [_ROWS, []], ids=["odd", "empty"])
def test_duplicate_groups_match_full_text_comparison(spark, rows):
    rows = documents(spark, rows)
    assert_rows_equal(exact_dedup.find_exact_duplicates(rows), run_reference_sql(rows))


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_fingerprint", lambda chunk: length(chunk) % 3)
    df = documents(spark, _ROWS)
    assert_rows_equal(exact_dedup.find_exact_duplicates(df), run_reference_sql(df))


def test_unique_chunks_are_not_shuffled(spark):
    texts = [_LONG_TEXT[:2000] + prose(seed, 8000) for seed in range(60)]
    df = materialize(documents(spark, list(enumerate([*texts, texts[0]]))))
    existing_files = get_shuffle_file_sizes(spark)
    result_df = materialize(exact_dedup.find_exact_duplicates(df))
    shuffle_bytes = sum(
        size
        for file, size in get_shuffle_file_sizes(spark).items()
        if file not in existing_files
    )
    assert shuffle_bytes < sum(map(len, texts)) / 10
    assert_rows_equal(result_df, run_reference_sql(df))


@pytest.mark.parametrize(
    "filter_words", [1, 1 << 22], ids=["full filter", "sparse filter"]
)
def test_distinct_chunks_get_unique_ids(spark, monkeypatch, filter_words):
    monkeypatch.setattr("starloom.operators.prefilter.FILTER_WORDS", filter_words)
    monkeypatch.setattr(exact_dedup, "_fingerprint", length)
    texts = {
        None: "ab",
        1: "cd",
        2: "",
        3: prose(3, 40_000),
        4: _LONG_TEXT,
        5: "An opening. " + _LONG_TEXT,
    }
    recipe_rows = exact_dedup.build_chunk_recipes(
        documents(spark, list(texts.items()))
    ).collect()
    recipes = {row.doc_id: row.recipe for row in recipe_rows}
    chunk_id_pairs = {
        (chunk, (entry.fingerprint, entry.variant))
        for doc_id, chunks in zip(
            texts, collect_chunks(spark, texts.values()), strict=True
        )
        for chunk, entry in zip(chunks, recipes[doc_id], strict=True)
    }
    chunks, chunk_ids = map(set, zip(*chunk_id_pairs))
    assert len(chunk_id_pairs) == len(chunks) == len(chunk_ids)
    assert {(b"ab", (2, 0)), (b"cd", (2, 1))} <= chunk_id_pairs


def test_chunks_reconstruct_text_and_respect_size_limits(spark):
    texts = [text or "" for _, text in make_edge_case_rows()]
    for text, chunks in zip(texts, collect_chunks(spark, texts), strict=True):
        assert b"".join(chunks) == text.encode()
        assert all(len(chunk) <= exact_dedup.MAX_CHUNK for chunk in chunks)
        assert all(len(chunk) >= exact_dedup.MIN_CHUNK for chunk in chunks[:-1])


def test_insertion_changes_only_nearby_chunks(spark):
    original, shifted = collect_chunks(
        spark, [_LONG_TEXT, "A new opening. " + _LONG_TEXT]
    )
    assert len(original) > 10 and len(set(original) - set(shifted)) <= 2


def test_dedup_keeps_one_full_row_per_text(spark):
    df = documents(spark, _ROWS)
    deduped_df = exact_dedup.drop_exact_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    expected = [
        (doc_id, digest)
        for doc_id, _, _, is_retained, digest in run_reference_sql(df)
        if is_retained
    ]
    assert_rows_equal(
        deduped_df.selectExpr("doc_id", "sha2(coalesce(text, ''), 256)"), expected
    )


def test_dedup_with_few_duplicates_does_not_shuffle_text(spark):
    df = materialize(
        documents(spark, [(doc_id, prose(doc_id % 7, 50)) for doc_id in range(30)])
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = exact_dedup.drop_exact_duplicates(df)
        assert "hashpartitioning" not in get_executed_plan(deduped_df)
    assert_rows_equal(deduped_df, df.where("doc_id >= 23"))


def test_dedup_above_broadcast_limit_keeps_same_rows(spark, monkeypatch):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_ROWS", 0)
    retained_rows = [(2, "a"), (3, "b"), (3, "c"), (None, "d"), (5, "e"), (4, "f")]
    dropped_rows = [
        (1, "a"),
        (3, "b"),
        (None, "d"),
        (None, "a"),
        (4, "e"),
        (0, "a"),
        (0, "b"),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = exact_dedup.drop_exact_duplicates(
            documents(spark, retained_rows + dropped_rows)
        )
        assert_rows_equal(deduped_df, documents(spark, retained_rows))


def test_sample_data_matches_reference_sql(spark, sample_dir):
    assert_rows_equal(
        exact_copies(spark, sample_dir),
        run_reference_sql(read_table(spark, sample_dir, "documents")),
    )
