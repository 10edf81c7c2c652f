"""Near-duplicate detection by Hamming distance between SimHash fingerprints.

Spark sorts the distinct fingerprints by Gray rank and splits them into segments of bounded size,
each the root of a `GrayIndex`. Fingerprints within distance d match on at least one of d + 1 bit
blocks, so there is one sort order per block, with that block rotated to the front. A segment is
then compared only with itself and with segments that share a leading block and whose root patterns
are within the distance threshold. No match is missed, and large near-duplicate clusters are spread
over many tasks, each of which emits a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)
from xxhash import xxh64_intdigest

from starloom.llm.batches import Batches, split_batches_by_bytes, map_batches
from starloom.llm.documents import deduplicate_documents, select_texts, text_or_empty
from starloom.llm.gray_index import GrayIndex
from starloom.operators.graph import connected_components
from starloom.operators.joins import skew_join
from starloom.operators.sizes import get_shuffle_partitions
from starloom.sources.scratch import materialize

SEED = 42
SEGMENT_SIZE = 1 << 15

_BATCH_BYTES = 4 << 20
_SHINGLES_PER_BATCH = 1 << 15
_SEGMENT_SCHEMA = (
    "turn int, first long, last long, mask long, pattern long, members binary"
)


def find_near_duplicates(
    documents: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint`, `group` and `component_id` for each document.

    Fingerprints are signed longs and match if their Hamming distance is at most `max_distance`.
    `group` is the smallest fingerprint in the connected component, and `component_id` its smallest
    non-null `doc_id`. Null, empty and blank texts have fingerprint 0 and are matched normally. Rows
    with a null or duplicate `doc_id` are preserved. Empty input returns an empty DataFrame.
    """
    fingerprints = materialize(compute_fingerprints(documents, shingle_size))
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    groups = connected_components(find_spanning_edges(distinct, max_distance))
    members = distinct.join(groups.toDF("fingerprint", "group"), "fingerprint", "left")
    members = materialize(members.withColumn("group", coalesce("group", "fingerprint")))
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    components = skew_join(members.drop("doc_id"), component_ids, "group")
    return skew_join(fingerprints, components, "fingerprint")


def drop_near_duplicates(
    documents: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the full row with the smallest `doc_id` in each group of near duplicates.

    A null id is kept only if its group has no non-null id. For duplicate ids, one row is kept.
    """
    components = find_near_duplicates(documents, shingle_size, max_distance)
    canonical = components.where(col("doc_id").eqNullSafe(col("component_id")))
    keys_to_keep = canonical.groupBy("group", "doc_id").agg(
        F.min("text_hash").alias("identity")
    )
    return deduplicate_documents(documents, xxhash64(text_or_empty()), keys_to_keep)


def compute_fingerprints(documents: DataFrame, shingle_size: int = 4) -> DataFrame:
    """Return `doc_id`, `text_hash` and the SimHash `fingerprint` of each document's full text.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in
    the XXH64 hash of more than half the shingles, counting duplicates. A text with fewer than
    `shingle_size` words forms a single shingle.
    """
    if shingle_size < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batches(batches: Batches) -> Iterator[list]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            fingerprints = b"".join(_simhash(text, shingle_size) for text in texts)
            yield [
                batch["doc_id"],
                batch["text_hash"],
                np.frombuffer(fingerprints, "<i8"),
            ]

    texts = select_texts(documents).withColumn("text_hash", xxhash64("text"))
    return map_batches(
        texts, fingerprint_batches, "doc_id long, text_hash long, fingerprint long"
    )


def find_spanning_edges(df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`a`, `b`) that give the same connected components as all matching pairs.

    The `fingerprint` values in `df` must be distinct.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(f"max_distance must be from 0 to 63, not {max_distance}")
    block_bits = 64 // (max_distance + 1)
    rotations = [block * block_bits for block in range(max_distance + 1)]
    build = partial(_build_segments, SEGMENT_SIZE)
    segments = materialize(
        map_batches(_sort_by_gray_rank(df, rotations), build, _SEGMENT_SCHEMA)
    )

    indexed = segments.select("turn", "first", "members")
    queries = segments.selectExpr("turn", "first AS other", "members AS queries")
    pairs = _find_candidate_segment_pairs(segments, block_bits, max_distance)
    joined = skew_join(
        skew_join(pairs, indexed, ["turn", "first"]), queries, ["turn", "other"]
    )
    searches = joined.unionByName(indexed, allowMissingColumns=True)
    shuffled = searches.repartition(
        get_shuffle_partitions(searches), "turn", "first", "other"
    )
    return map_batches(
        shuffled, partial(_search_segments, block_bits, max_distance), "a long, b long"
    )


def _simhash(text: bytes, shingle_size: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_size, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(width)])
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _sort_by_gray_rank(fingerprints: DataFrame, rotations: list[int]) -> DataFrame:
    """Rotate each fingerprint left by each rotation, then sort by rotation (`turn`) and Gray rank.

    Ranks are compared as signed integers, which only shifts the start of the Gray cycle by half.
    """
    rotated = expr(
        "shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn)"
    )
    df = fingerprints.select("fingerprint", explode(lit(rotations)).alias("turn"))
    df = df.select("turn", rotated.alias("rotated"), rotated.alias("rank"))
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn("rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})"))
    return (
        df.repartitionByRange("turn", "rank")
        .sortWithinPartitions("turn", "rank")
        .drop("rank")
    )


def _build_segments(size: int, batches: Batches) -> Iterator[list]:
    def build_segment(rotation: int, members: np.ndarray) -> list:
        all_set = np.bitwise_and.reduce(members)
        any_set = np.bitwise_or.reduce(members)
        row = (
            rotation,
            members[0],
            members[-1],
            ~(all_set ^ any_set),
            all_set,
            members.tobytes(),
        )
        return [[value] for value in row]

    buffers: dict[int, np.ndarray] = {}
    for batch in batches:
        rotations = batch["turn"].to_numpy()
        values = batch["rotated"].to_numpy()
        for rotation in np.unique(rotations).tolist():
            members = np.concatenate(
                [buffers.get(rotation, values[:0]), values[rotations == rotation]]
            )
            while len(members) > size:
                yield build_segment(rotation, members[:size])
                members = members[size:]
            buffers[rotation] = members
    for rotation, members in buffers.items():
        yield build_segment(rotation, members)


def _find_candidate_segment_pairs(
    segments: DataFrame, block_bits: int, max_distance: int
) -> DataFrame:
    """Return segment pairs that may contain a match, as `turn`, `first` and `other`.

    Each segment is identified by its first member. Equal leading blocks are adjacent in Gray order,
    so segments can only share them at their boundaries.
    """
    blocks = [
        shiftrightunsigned(boundary, 64 - block_bits) for boundary in ("first", "last")
    ]
    block = explode(array_distinct(array(blocks))).alias("block")
    left_df = segments.select("turn", block, "first", "mask", "pattern")
    right_df = left_df.toDF("turn", "block", "other", "other_mask", "other_pattern")
    min_distance = expr("bit_count((pattern ^ other_pattern) & mask & other_mask)")
    is_candidate = (col("first") < col("other")) & (min_distance <= max_distance)
    pairs = skew_join(left_df, right_df, ["turn", "block"], where=is_candidate)
    return pairs.select("turn", "first", "other").distinct()


def _search_segments(
    block_bits: int, max_distance: int, batches: Batches
) -> Iterator[list]:
    """Match each segment against its `queries`, or against itself if `queries` is null."""
    prefix_mask = (1 << 64) - (1 << (64 - block_bits))
    for batch in batches:
        for rotation, members, query_blob in zip(
            batch["turn"], batch["members"], batch["queries"]
        ):
            indexed = nodes = queries = np.frombuffer(members.as_py(), np.uint64)
            limits = np.arange(len(indexed))
            if query_blob.is_valid:
                queries = np.frombuffer(query_blob.as_py(), np.uint64)
                nodes = np.append(indexed, queries)
                limits = np.full(len(queries), len(indexed))
            roots = np.arange(len(nodes))
            matches = GrayIndex(indexed).search(
                queries, max_distance, prefix_mask, limits
            )
            for query_indices, member_indices in matches:
                _union_sets(
                    roots, len(nodes) - len(queries) + query_indices, member_indices
                )
            shift = rotation.as_py()
            fingerprints = ((nodes >> shift) | (nodes << (-shift % 64))).view(np.int64)
            has_parent = roots != np.arange(len(nodes))
            yield [fingerprints[has_parent], fingerprints[roots[has_parent]]]


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the union-find sets of each (`a`, `b`) pair in place, with full path compression."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
