"""Approximate nearest-neighbour search by inner product, using an inverted multi-index.

Each half of a vector is quantised with its own codebook, and the centroid pair identifies its cell.
A query probes cells in order of summed subvector-to-centroid distance (the negated inner product)
until it has enough candidates, which are then reranked using their original vectors. See Babenko
and Lempitsky, "The Inverted Multi-Index" (2012).

Input DataFrames need `vec_id` and `embedding`; other columns are ignored. Rows are dropped if the
ID is null, or the vector is null, all zeros, not of the most common length, or contains a null or
non-finite value. Every distinct vector for an ID is used, both as an index entry and as a query,
and each pair of IDs gets the highest score among its vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from starloom.llm.batches import Batches, map_batches
from starloom.llm.sampling import bounded_sample
from starloom.operators.joins import skew_join
from starloom.operators.selection import top_per_group
from starloom.operators.sizes import get_shuffle_partitions
from starloom.sources.scratch import materialize

MAX_CENTROIDS = 1024

# Each task scores one query block against one index page at a time, which bounds its memory use.
PAGE_ENTRIES = 2048
QUERY_BLOCK_SIZE = 512

_K_MEANS_ITERATIONS = 15
_MAX_BUFFERED_HITS = 1 << 19
_HIT_DTYPE = np.dtype(
    [("query_id", "i8"), ("vec_id", "i8"), ("score", "f8"), ("cell", "i8")]
)
_PROBE_SCHEMA = "first int, lanes int, query_ids binary, queries binary, seconds binary"

Codebooks = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Cells:
    """The two codebooks and the entry count of each cell (centroid pair)."""

    codebooks: Codebooks
    sizes: np.ndarray

    @property
    def dimensions(self) -> int:
        """The dimensionality of a full vector."""
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def traverse(self, query: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield cells nearest first as (first centroid, second centroid, entries in prior cells)."""
        distances = [
            -(codebook @ subvector)
            for codebook, subvector in zip(self.codebooks, _split_subvectors(query))
        ]
        first_ids, second_ids = (
            np.argsort(dists, kind="stable").tolist() for dists in distances
        )
        first_dists, second_dists = (np.sort(dists).tolist() for dists in distances)
        heap = [(first_dists[0] + second_dists[0], 0, 0)]
        depth = 0
        while heap:
            _, row, column = heapq.heappop(heap)
            yield first_ids[row], second_ids[column], depth
            depth += self.sizes.item(first_ids[row], second_ids[column])
            if column + 1 < len(second_dists):
                heapq.heappush(
                    heap, (first_dists[row] + second_dists[column + 1], row, column + 1)
                )
            if column == 0 and row + 1 < len(first_dists):
                heapq.heappush(
                    heap, (first_dists[row + 1] + second_dists[0], row + 1, 0)
                )

    def depths(self, query: np.ndarray, cell_ids: list[int]) -> list[int]:
        """Count the entries scanned before each cell. `cell_ids` are flat indices into `sizes`."""
        traversal = self.traverse(query)
        remaining = set(cell_ids)
        depth_by_cell = {}
        while remaining:
            first_id, second_id, depth = next(traversal)
            if (cell_id := first_id * len(self.sizes) + second_id) in remaining:
                remaining.remove(cell_id)
                depth_by_cell[cell_id] = depth
        return [depth_by_cell[cell_id] for cell_id in cell_ids]

    def visited(self, query: np.ndarray, candidates: int) -> np.ndarray:
        """Return a bitmap of probed cells: one row per first centroid, one bit per second centroid."""
        is_probed = np.zeros(self.sizes.shape, bool)
        for first_id, second_id, depth in self.traverse(query):
            if depth >= candidates:
                break
            is_probed[first_id, second_id] = True
        return np.packbits(is_probed, axis=1)


@dataclass(frozen=True)
class MultiIndex:
    """An index of all valid vectors, grouped by first centroid into pages of bounded size."""

    cells: Broadcast[Cells]
    vectors: DataFrame
    pages: DataFrame

    @classmethod
    def build(cls, vectors_df: DataFrame, sample_size: int = 32_768) -> MultiIndex:
        """Index all vectors, fitting the codebooks with k-means on `sample_size` of them."""
        length_counts_df = (
            _filter_valid_vectors(vectors_df)
            .groupBy(size("embedding").alias("length"))
            .count()
        )
        most_common = length_counts_df.orderBy(desc("count"), "length").first()
        dimensions = most_common.length if most_common else 1
        vectors_df = materialize(_deduplicate_vectors(vectors_df, dimensions))
        sample = bounded_sample(
            vectors_df, sample_size, "vec_id", "embedding"
        ).toArrow()["embedding"]
        points = _to_matrix(sample.combine_chunks(), dimensions)
        num_centroids = min(isqrt(vectors_df.count()) // 4 + 1, MAX_CENTROIDS)
        codebooks = tuple(
            _fit_k_means(subvectors, num_centroids)
            for subvectors in _split_subvectors(points)
        )

        schema = "first int, second int, vec_id long, embedding array<double>"
        entries_df = map_batches(
            vectors_df, partial(_quantise, codebooks, dimensions), schema
        )
        first_ids, second_ids, counts = (
            entries_df.groupBy("first", "second").count().toArrow().columns
        )
        cell_sizes = np.zeros((num_centroids, num_centroids), np.int64)
        cell_sizes[first_ids.to_numpy(), second_ids.to_numpy()] = counts.to_numpy()

        page_count = get(lit(_page_counts(cell_sizes).tolist()), "first")
        entry = struct("second", "vec_id", "embedding")
        page = pmod(F.hash("vec_id", "embedding"), page_count)
        pages_df = entries_df.groupBy("first", page.alias("page")).agg(
            sort_array(collect_list(entry)).alias("entries")
        )
        broadcast_cells = vectors_df.sparkSession.sparkContext.broadcast(
            Cells(codebooks, cell_sizes)
        )
        return cls(broadcast_cells, vectors_df, materialize(pages_df))

    def search(self, queries_df: DataFrame, count: int, candidates: int) -> DataFrame:
        """Find each query's top `count` matches in the nearest cells covering `candidates` entries.

        Returns `query_id`, a 1-based `rank`, `vec_id`, the exact `score` and the entry's `cell`.
        Ties are broken by ascending `vec_id`, and matches on the query's own ID are excluded.
        """
        cell_sizes = self.cells.value.sizes
        queries_df = _deduplicate_vectors(queries_df, self.cells.value.dimensions)
        blocks_df = queries_df.repartition(
            max(ceil(queries_df.count() / QUERY_BLOCK_SIZE), 1)
        )
        # Salt the join key with `lane` so that skewed cells are spread over many tasks. Each centroid
        # gets salts in proportion to its entry count, and its queries are replicated to every salt.
        target_salt_counts = (
            2
            * get_shuffle_partitions(queries_df)
            * cell_sizes.sum(axis=1)
            // max(cell_sizes.sum(), 1)
            + 1
        )
        salt_counts = np.minimum(target_salt_counts, _page_counts(cell_sizes)).tolist()
        probes_df = map_batches(
            blocks_df,
            partial(_build_probes, self.cells, salt_counts, candidates),
            _PROBE_SCHEMA,
        )
        probes_df = probes_df.withColumn(
            "lane", explode(sequence(lit(0), col("lanes") - 1))
        )
        pages_df = self.pages.withColumn(
            "lane", col("page") % get(lit(salt_counts), "first")
        )
        hits_df = map_batches(
            skew_join(pages_df, probes_df, ["first", "lane"]),
            partial(_rerank, len(cell_sizes), count),
            "query_id long, vec_id long, score double, cell long",
        )
        best_hits_df = hits_df.groupBy("query_id", "vec_id").agg(
            F.max(struct("score", "cell")).alias("hit")
        )
        best_hits_df = best_hits_df.select("query_id", "vec_id", "hit.*")
        ranked_df = top_per_group(
            best_hits_df, ["query_id"], [desc("score"), "vec_id"], count, "rank"
        )
        return ranked_df.select("query_id", "rank", "vec_id", "score", "cell")

    def candidates_for(
        self, recall: float, count: int, num_trial_queries: int = 200
    ) -> int:
        """Estimate the candidates needed to reach `recall` on the true top `count` neighbours.

        Ground truth comes from an exhaustive search for `num_trial_queries` of the indexed vectors.
        """
        cells = self.cells.value
        sample_df = bounded_sample(
            self.vectors, num_trial_queries, "vec_id", "embedding"
        )
        # Hits are keyed by query ID, so trial queries must have unique IDs.
        trials_df = top_per_group(
            sample_df, ["vec_id"], [xxhash64("embedding")], 1, "place"
        )
        trials_df = materialize(trials_df.drop("place"))
        ground_truth_df = self.search(trials_df, count, int(cells.sizes.sum()))
        true_cells = dict(
            ground_truth_df.groupBy("query_id").agg(collect_list("cell")).collect()
        )
        depths = [0]
        for vec_id, embedding in trials_df.collect():
            depths += cells.depths(np.array(embedding), true_cells.get(vec_id, []))
        return max(int(np.quantile(depths, recall, method="higher")), count) + 1


def find_nearest_neighbours(
    vectors_df: DataFrame, queries_df: DataFrame, count: int, recall: float = 0.96
) -> DataFrame:
    """Build an index and search it at the target `recall`. Empty input returns no rows."""
    index = MultiIndex.build(vectors_df)
    return index.search(queries_df, count, index.candidates_for(recall, count)).drop(
        "cell"
    )


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_non_zero = exists("embedding", lambda value: value != 0)
    return typed_df.where(col("vec_id").isNotNull() & is_finite & is_non_zero)


def _deduplicate_vectors(vectors_df: DataFrame, dimensions: int) -> DataFrame:
    return (
        _filter_valid_vectors(vectors_df)
        .where(size("embedding") == dimensions)
        .distinct()
    )


def _to_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(-1, dimensions)


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _page_counts(cell_sizes: np.ndarray) -> np.ndarray:
    return cell_sizes.sum(axis=1) // PAGE_ENTRIES + 1


def _nearest_centroids(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    return (points @ codebook.T - (codebook**2).sum(axis=1) / 2).argmax(axis=1)


def _fit_k_means(points: np.ndarray, centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm, seeded with distinct points. Empty clusters keep their centroid."""
    distinct = np.random.default_rng(0).permutation(np.unique(points, axis=0))
    codebook = np.resize(distinct, (centroids, points.shape[1]))
    chunks = np.array_split(points, len(points) // 4096 + 1)
    for _ in range(_K_MEANS_ITERATIONS):
        assignments = np.concatenate(
            [_nearest_centroids(chunk, codebook) for chunk in chunks]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(assignments, minlength=centroids)[:, None]
        np.add.at(sums, assignments, points)
        np.divide(sums, counts, out=codebook, where=counts > 0)
    return codebook


def _quantise(
    codebooks: Codebooks, dimensions: int, batches: Batches
) -> Iterator[list]:
    for batch in batches:
        subvectors = _split_subvectors(_to_matrix(batch["embedding"], dimensions))
        yield [
            *map(_nearest_centroids, subvectors, codebooks),
            batch["vec_id"],
            batch["embedding"],
        ]


def _build_probes(
    shared: Broadcast[Cells], lanes: list[int], candidates: int, batches: Batches
) -> Iterator[list]:
    """Yield the probing queries and their cell bitmaps for each query block and first centroid."""
    cells = shared.value
    for batch in batches:
        for start in range(0, len(batch), QUERY_BLOCK_SIZE):
            block = batch.slice(start, QUERY_BLOCK_SIZE)
            query_ids, queries = block["vec_id"].to_numpy(), _to_matrix(
                block["embedding"], cells.dimensions
            )
            probe_bitmaps = np.stack(
                [cells.visited(query, candidates) for query in queries], axis=1
            )
            for first_id, bitmaps in enumerate(probe_bitmaps):
                if (has_probes := bitmaps.any(axis=1)).any():
                    buffers = [
                        values[has_probes].tobytes()
                        for values in (query_ids, queries, bitmaps)
                    ]
                    yield [[value] for value in (first_id, lanes[first_id], *buffers)]


def _rerank(centroids: int, count: int, batches: Batches) -> Iterator[list]:
    """Score this task's pages and yield each query's top hits whenever the buffer is flushed."""
    hit_buffer = [np.empty(0, _HIT_DTYPE)]
    num_buffered = 0
    for batch in batches:
        for joined_row in batch.to_struct_array():
            hit_buffer.append(_search_page(joined_row, centroids, count))
            num_buffered += len(hit_buffer[-1])
            if num_buffered > _MAX_BUFFERED_HITS:
                yield _hit_columns(hit_buffer, count)
                hit_buffer, num_buffered = hit_buffer[:1], 0
    yield _hit_columns(hit_buffer, count)


def _search_page(joined_row: pa.StructScalar, centroids: int, count: int) -> np.ndarray:
    query_ids = np.frombuffer(joined_row["query_ids"].as_buffer(), np.int64)
    queries = np.frombuffer(joined_row["queries"].as_py()).reshape(len(query_ids), -1)
    bits = np.unpackbits(np.frombuffer(joined_row["seconds"].as_buffer(), np.uint8))
    is_probed = bits.reshape(len(query_ids), -1).view(bool)
    second_ids, vec_ids, embeddings = joined_row["entries"].values.flatten()
    second_ids = second_ids.to_numpy()
    vec_ids = vec_ids.to_numpy()
    vectors = _to_matrix(embeddings, queries.shape[1])

    scores = np.full((len(queries), len(vectors)), -np.inf)
    for start, end in pairwise(
        np.flatnonzero(np.diff(second_ids, prepend=-1, append=-1))
    ):
        query_mask = is_probed[:, second_ids[start]]
        # Unlike matmul, einsum rounds identical vectors the same way regardless of their position.
        scores[query_mask, start:end] = np.einsum(
            "qd,vd->qv", queries[query_mask], vectors[start:end]
        )
    scores[query_ids[:, None] == vec_ids] = -np.inf
    # Keep one extra entry per duplicate ID so that `count` distinct IDs pass the threshold.
    cutoff_index = max(len(np.unique(vec_ids)) - count, 0)
    thresholds = np.partition(scores, cutoff_index, axis=1)[:, cutoff_index, None]
    query_indices, entry_indices = np.nonzero(
        (scores >= thresholds) & (scores > -np.inf)
    )
    cell_ids = joined_row["first"].as_py() * centroids + second_ids[entry_indices]
    columns = [
        query_ids[query_indices],
        vec_ids[entry_indices],
        scores[query_indices, entry_indices],
        cell_ids,
    ]
    return _top_k_hits(np.rec.fromarrays(columns, _HIT_DTYPE), count)


def _top_k_hits(hits: np.ndarray, count: int) -> np.ndarray:
    """Keep the best hit per (`query_id`, `vec_id`), then return the top `count` for each query."""
    hits = hits[
        np.lexsort((-hits["cell"], -hits["score"], hits["vec_id"], hits["query_id"]))
    ]
    pairs = hits[["query_id", "vec_id"]]
    hits = np.delete(hits, np.flatnonzero(pairs[1:] == pairs[:-1]) + 1)
    hits = hits[np.lexsort((hits["vec_id"], -hits["score"], hits["query_id"]))]
    ranks = np.arange(len(hits)) - np.searchsorted(hits["query_id"], hits["query_id"])
    return hits[ranks < count]


def _hit_columns(chunks: list[np.ndarray], count: int) -> list[np.ndarray]:
    hits = _top_k_hits(np.concatenate(chunks), count)
    return [hits[name].copy() for name in _HIT_DTYPE.names]
