"""Tests for SimHash near-duplicate detection against brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from starloom.llm import simhash
from starloom.llm.gray_index import GrayIndex
from starloom.llm.queries import near_copies
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.support import assert_rows_equal, make_df, read_source_records

_ROWS = [
    *make_edge_case_rows(),
    *[(500 + i, f"{prose(500, 1500)} edit {i}") for i in range(12)],
]


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_pairs_within_hamming_distance(values, max_distance):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_components(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, 4)
    )
    for doc_id, fp in doc_fingerprints:
        member_ids = [
            i
            for i, other_fp in doc_fingerprints
            if other_fp in components[fp] and i is not None
        ]
        yield doc_id, fp, min(member_ids, default=None)


def make_fingerprint_chains(seed, num_chains, chain_length):
    """Generate fingerprint chains with steps both within and beyond the Hamming threshold."""
    rng = random.Random(seed)
    fingerprints = {0, 2**64 - 1, 2**63}
    for _ in range(num_chains):
        fp = rng.getrandbits(64)
        for _ in range(chain_length):
            fp ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            fingerprints.add(fp)
    return np.array(sorted(fingerprints), np.uint64)


@pytest.mark.parametrize("count", [1, 4, 5, 700])
def test_index_search_matches_brute_force(count):
    fingerprints = make_fingerprint_chains(count, 30, 30)[:count]
    matches = GrayIndex(fingerprints).search(fingerprints, 4, 0, np.full(count, count))
    pairs = sorted(
        pair for queries, members in matches for pair in zip(queries, members)
    )
    assert pairs == list(
        zip(*np.nonzero(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4))
    )


def test_root_to_leaf_masks_cover_each_bit_once():
    fingerprints = make_fingerprint_chains(1, 10, 10)
    levels = GrayIndex(fingerprints).levels
    leaves = np.arange(len(fingerprints))
    masks = [level.mask[leaves // 4**height] for height, level in enumerate(levels)]
    assert (np.bitwise_count(masks).sum(axis=0) == 64).all()


@pytest.mark.parametrize(
    ("distance", "segment_size"), [(4, 7), (4, 10_000), (2, 50), (0, 50)]
)
def test_spanning_edges_preserve_connectivity_across_segments(
    spark, monkeypatch, distance, segment_size
):
    monkeypatch.setattr(simhash, "SEGMENT_SIZE", segment_size)
    fingerprints = make_fingerprint_chains(distance, 20, 40).view(np.int64).tolist()
    edges_df = simhash.find_spanning_edges(
        make_df(spark, "fingerprint long", zip(fingerprints)), distance
    )
    assert find_connected_components(
        fingerprints, edges_df.collect()
    ) == find_connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, distance)
    )


def test_dense_near_duplicate_cluster_produces_few_edges(spark):
    cluster = sorted({(1 << a) | (1 << b) for a in range(63) for b in range(63)})
    edges = simhash.find_spanning_edges(
        make_df(spark, "fingerprint long", zip(cluster)), 4
    ).collect()
    assert len(edges) <= 5 * len(cluster)
    assert find_connected_components(cluster, edges)[1] == set(cluster)


@pytest.mark.parametrize("rows", [_ROWS, []], ids=["odd", "empty"])
def test_components_match_brute_force(spark, rows):
    result_df = simhash.find_near_duplicates(documents(spark, rows))
    expected = [
        (i, (fp + 2**63) % 2**64 - 2**63, component_id)
        for i, fp, component_id in reference_components(rows)
    ]
    assert_rows_equal(
        result_df.select("doc_id", "fingerprint", "component_id"), expected
    )


def test_dedup_keeps_one_document_per_component(spark):
    base_text = prose(1, 3000)
    other_text = prose(2, 50)
    retained_rows = [(3, base_text), (3, other_text), (None, prose(3, 50)), (8, None)]
    dropped_rows = [
        (3, other_text),
        (4, base_text + " more"),
        (None, base_text),
        (9, " "),
        (None, prose(3, 50)),
    ]
    df = documents(spark, retained_rows + dropped_rows)
    deduped_df = simhash.drop_near_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    assert_rows_equal(deduped_df.select("doc_id", "text"), retained_rows)


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_source_records(sample_dir, "documents")
    ]
    expected = [
        (i, f"{fp:016x}", component_id)
        for i, fp, component_id in reference_components(rows)
    ]
    assert_rows_equal(near_copies(spark, sample_dir), expected)
