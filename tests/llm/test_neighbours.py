"""Tests for the inverted multi-index against brute-force nearest neighbour search."""

import numpy as np
import pytest

from starloom.llm import neighbours
from starloom.llm.neighbours import Cells, MultiIndex, find_nearest_neighbours
from starloom.llm.queries import nearest_embeddings
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, make_df, read_source_records


def table(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<double>", rows)
    )


def brute_force_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        scores = {
            i: float(np.dot(vectors[query_id], vector)) for i, vector in vectors.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda i: (-scores[i], i))[:k]
        yield from (
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, start=1)
        )


def brute_force_neighbours_with_duplicate_ids(rows, query_ids, k):
    for query_id in query_ids:
        query_vectors, scores = (
            np.array([vector for i, vector in rows if i == query_id]),
            {},
        )
        for i, vector in rows:
            scores[i] = max(
                scores.get(i, -np.inf), float((query_vectors @ vector).max())
            )
        top_ids = sorted(scores.keys() - {query_id}, key=lambda i: (-scores[i], i))[:k]
        yield from (
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, start=1)
        )


def compute_recall(actual, expected):
    pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    return len(pairs & {(row.query_id, row.vec_id) for row in actual}) / len(pairs)


def test_cells_are_traversed_in_order_of_summed_distance():
    rng = np.random.default_rng(0)
    codebook_a = rng.normal(size=(6, 3))
    codebook_b = rng.normal(size=(6, 2))
    query = rng.normal(size=5)
    cells = list(Cells((codebook_a, codebook_b), np.full((6, 6), 2)).traverse(query))
    distances = -(codebook_a @ query[:3])[:, None] - codebook_b @ query[3:]
    assert [6 * row + column for row, column, _ in cells] == np.argsort(
        distances, None
    ).tolist()
    assert [depth for _, _, depth in cells] == list(range(0, 72, 2))


def test_cell_depth_counts_entries_in_all_closer_cells():
    codebooks = np.array([[1.0], [5.0]]), np.array([[2.0], [0.0]])
    cells = Cells(codebooks, np.array([[1, 10], [100, 1000]]))
    assert cells.depths(np.ones(2), [0, 2, 3, 0]) == [1100, 0, 100, 1100]
    assert cells.depths(np.ones(2), []) == []


def test_recall_on_sample_data_is_at_least_90_percent(spark, large_dir):
    records = read_source_records(large_dir, "embeddings")
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in records}
    actual = nearest_embeddings(spark, large_dir).collect()
    expected = list(
        brute_force_neighbours(vectors, [i for i in vectors if i % 20 == 0], 20)
    )
    assert len(actual) == len(expected) and compute_recall(actual, expected) >= 0.9
    exact_scores = [vectors[row.query_id] @ vectors[row.vec_id] for row in actual]
    assert [row.score for row in actual] == pytest.approx(exact_scores, abs=1e-14)


def test_clustered_vectors_need_few_candidates(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 16)).repeat(100, axis=0) + rng.normal(
        0, 0.1, (4000, 16)
    )
    df = table(spark, enumerate(points.tolist()))
    index = MultiIndex.build(df)
    num_candidates = index.candidates_for(0.96, 10)
    actual = index.search(df.where("vec_id % 40 = 0"), 10, num_candidates).collect()
    assert num_candidates < 800
    assert (
        compute_recall(
            actual,
            brute_force_neighbours(dict(enumerate(points)), range(0, 4000, 40), 10),
        )
        >= 0.9
    )


def test_oversized_cell_is_paged_and_ties_break_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PAGE_ENTRIES", 16)
    points = np.random.default_rng(2).normal(size=(300, 7))
    points[::3] = points[0]
    df = table(spark, enumerate(points.tolist()))
    index = MultiIndex.build(df)
    assert max(len(page.entries) for page in index.pages.collect()) < 40
    result_df = index.search(df.where("vec_id < 9"), 20, candidates=300).drop("cell")
    assert_rows_equal(
        result_df, brute_force_neighbours(dict(enumerate(points)), range(9), 20)
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {
        0: [1.0, 2.0, 0.0],
        1: [-9.0, 0.0, 1.0],
        2: [30.0, 0.5, 1.0],
        -5: [0.0, 0.0, 1e-3],
    }
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [np.nan, 1.0, 1.0],
        [-np.inf] * 3,
        [1.0],
    ]
    edge_case_rows = [
        (2, valid_vectors[2]),
        (2, [1.0, 1.0, 1.0]),
        (None, [5.0, 5.0, 5.0]),
    ]
    df = table(
        spark,
        [
            *valid_vectors.items(),
            *enumerate(invalid_vectors, start=10),
            *edge_case_rows,
        ],
    )
    expected = brute_force_neighbours_with_duplicate_ids(
        [*valid_vectors.items(), *edge_case_rows[:2]], valid_vectors, 20
    )
    assert_rows_equal(find_nearest_neighbours(df, df, 20), expected)


@pytest.mark.parametrize("page_entries", [16, 2048])
def test_searches_all_vectors_per_id_and_deduplicates_results(
    spark, monkeypatch, page_entries
):
    monkeypatch.setattr(neighbours, "PAGE_ENTRIES", page_entries)
    rng = np.random.default_rng(3)
    points = rng.normal(size=(120, 6))
    cluster = 1.5 * points[0] + rng.normal(0, 0.01, (100, 6))
    entries = [
        *zip([*range(40)] * 3, points.tolist()),
        *((7, point) for point in cluster.tolist()),
    ]
    df = table(spark, entries)
    index = MultiIndex.build(df)
    result_df = index.search(df.where("vec_id < 9"), 5, candidates=220).drop("cell")
    assert_rows_equal(
        result_df, brute_force_neighbours_with_duplicate_ids(entries, range(9), 5)
    )
    assert max(len(page.entries) for page in index.pages.collect()) < 2.5 * page_entries


@pytest.mark.parametrize("rows", [[], [(0, [2.0])]], ids=["empty", "single"])
def test_returns_no_rows_without_candidates(spark, rows):
    assert (
        find_nearest_neighbours(table(spark, rows), table(spark, rows), 20).collect()
        == []
    )
