"""Remove near-duplicate texts within each label of a labelled sample.

MinHash LSH generates candidate pairs. It misses about one in 4,600 pairs at the similarity
threshold, in which case both texts are kept. A text is dropped only after an exact comparison of
the full shingle sets.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_list, size

from starloom.llm.batches import (
    Batches,
    split_batches_by_bytes,
    sizes_to_offsets,
    map_batches,
)
from starloom.llm.ngrams import Words, mixed
from starloom.sources.scratch import materialize

MIN_SIMILARITY = 0.8
SHINGLE_WORDS = 5

_BANDS = 16
_HASHES_PER_BAND = 4
_COMPARISON_BATCH_SIZE = 32
_BATCH_BYTES = 1 << 20


class _ShingledText(NamedTuple):
    group: int
    doc_id: int
    bands: list[int]
    shingles: np.ndarray


def deduplicate_sample(sample_df: DataFrame) -> DataFrame:
    """Drop near-duplicates from a bounded sample with `text`, `label` and a unique `doc_id`.

    A row is dropped if its shingles have a Jaccard similarity of at least `MIN_SIMILARITY` with
    those of a retained row with a smaller ID. Texts with no words are duplicates of each other.
    """
    bands_df = map_batches(sample_df, _emit_band_rows, "doc_id long, band long")
    buckets_df = bands_df.groupBy("band").agg(collect_list("doc_id").alias("ids"))
    components = _linked(
        buckets_df.where(size("ids") > 1).select("ids").toArrow()["ids"]
    )
    candidates_df = sample_df.join(
        broadcast(sample_df.sparkSession.createDataFrame(components)), "doc_id"
    )
    sorted_df = candidates_df.repartition("group").sortWithinPartitions(
        "group", "doc_id"
    )
    duplicates_df = materialize(
        map_batches(sorted_df, _find_duplicate_ids, "doc_id long")
    )
    return sample_df.join(broadcast(duplicates_df), "doc_id", "left_anti")


def _compute_minhash_signatures(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each text's LSH band hashes, seeded with its label, and its shingle hashes."""
    words = Words(batch["text"])
    hashes = words.shingles(SHINGLE_WORDS)
    # A text with fewer than `SHINGLE_WORDS` words is treated as a single shingle.
    shingles = [
        hashes[start:end][min(SHINGLE_WORDS, end - start) - 1 :]
        for start, end in pairwise(words.bounds)
    ]
    offsets = sizes_to_offsets(list(map(len, shingles)))
    values = np.concatenate(shingles)
    (non_empty,) = np.diff(offsets).nonzero()
    bands = mixed(batch["label"].to_numpy()[:, None] * _BANDS + np.arange(_BANDS))
    for seed in range(_BANDS * _HASHES_PER_BAND):
        values = mixed(values + seed)
        minhashes = np.minimum.reduceat(values, offsets[non_empty])
        bands[non_empty, seed % _BANDS] = mixed(
            bands[non_empty, seed % _BANDS] + minhashes
        )
    return bands, shingles


def _emit_band_rows(batches: Batches) -> Iterator[list]:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        yield [
            batch["doc_id"].to_numpy().repeat(_BANDS),
            _compute_minhash_signatures(batch)[0].ravel(),
        ]


def _linked(buckets: pa.ChunkedArray) -> pa.Table:
    """Map each `doc_id` to its connected component (`group`), linking IDs that share a bucket."""
    buckets = buckets.combine_chunks()
    members, doc_ids = pd.factorize(buckets.flatten().to_numpy(), sort=True)
    bucket_sizes = buckets.value_lengths().to_numpy()
    components = np.arange(len(doc_ids))
    prev_components = None
    while not np.array_equal(components, prev_components):
        prev_components = components.copy()
        bucket_minima = np.minimum.reduceat(
            components[members], sizes_to_offsets(bucket_sizes)[:-1]
        )
        np.minimum.at(components, members, bucket_minima.repeat(bucket_sizes))
        components = components[components]
    return pa.table({"doc_id": doc_ids, "group": components})


def _texts(batches: Batches) -> Iterator[_ShingledText]:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        bands, shingles = _compute_minhash_signatures(batch)
        groups = batch["group"].to_pylist()
        doc_ids = batch["doc_id"].to_pylist()
        yield from map(
            _ShingledText, groups, doc_ids, bands.tolist(), map(np.unique, shingles)
        )


def _find_duplicate_ids(batches: Batches) -> Iterator[list]:
    duplicate_ids = []
    for _, texts in groupby(_texts(batches), key=lambda text: text.group):
        retained_shingles, indices_by_band = [], defaultdict(list)
        for text in texts:
            candidates = sorted(
                set().union(*(indices_by_band.get(band, ()) for band in text.bands))
            )
            if _is_near_duplicate(
                text.shingles, [retained_shingles[index] for index in candidates]
            ):
                duplicate_ids.append(text.doc_id)
                continue
            for band in text.bands:
                indices_by_band[band].append(len(retained_shingles))
            retained_shingles.append(text.shingles)
    yield [duplicate_ids]


def _is_near_duplicate(shingles: np.ndarray, candidates: list[np.ndarray]) -> bool:
    if not len(shingles):
        return any(not len(candidate) for candidate in candidates)
    for start in range(0, len(candidates), _COMPARISON_BATCH_SIZE):
        batch = candidates[start : start + _COMPARISON_BATCH_SIZE]
        sizes = np.array(list(map(len, batch)))
        candidate_shingles = np.concatenate(batch)
        is_shared = (
            shingles.take(np.searchsorted(shingles, candidate_shingles), mode="clip")
            == candidate_shingles
        )
        intersection_sizes = np.diff(
            sizes_to_offsets(is_shared)[sizes_to_offsets(sizes)]
        )
        if (
            intersection_sizes / (len(shingles) + sizes - intersection_sizes)
            >= MIN_SIMILARITY
        ).any():
            return True
    return False
