"""Unpruned Kneser-Ney n-gram models, counted and fitted in shards on the executors.

Shards are broadcast in groups of bounded size, with one pass over the texts per group. A margin
is a sum over n-grams, so the partial results add up to the margin under the full model.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, pairwise
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.llm.batches import Batches, map_batches, chunk_offsets
from starloom.llm.kneser_ney import (
    ClassModels,
    NgramCounts,
    ModelSpec,
    GlobalStats,
    derive_all_orders,
    class_sizes,
    merge_counts,
)
from starloom.sources.scratch import materialize

# Per-worker memory budget for models. A worker may also hold one extra shard and the unigrams.
LOAD_BYTES = 256 << 20

_MERGE_BATCH_SIZE = 8
_SHARD_SCHEMA = "view int, shard int, bytes long, content binary"

# Maps one partition's batches to partial counts, each with one table per model spec.
NgramCounter = Callable[[Batches], Iterator[Sequence[NgramCounts]]]


class ShardGroup(NamedTuple):
    """A subset of the shard models, together with the unigram models of every view."""

    shapes: Sequence[ModelSpec]
    shard_count: int
    unigrams: dict[int, tuple[ClassModels, GlobalStats]]
    shards: dict[tuple[int, int], ClassModels]

    def margins(
        self, view: int, variant: int, ngrams: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return this group's contribution to each n-gram sequence's mean log-ratio of class 1 to 0."""
        codes, unique_ngrams = pd.factorize(ngrams, sort=True, size_hint=1 << 16)
        log_ratios = np.zeros(len(unique_ngrams))
        for shard, indices in _split_by_shard(
            self.shapes[view], unique_ngrams, self.shard_count
        ):
            if models := self.shards.get((view, shard)):
                unigrams, _ = self.unigrams[view]
                class0_probs, class1_probs = models.probabilities(
                    unique_ngrams[indices], variant, unigrams
                ).T
                log_ratios[indices] = np.log(class1_probs / class0_probs)
        lengths = np.diff(offsets)
        result = np.zeros(len(offsets) - 1)
        (nonempty,) = lengths.nonzero()
        result[nonempty] = (
            np.add.reduceat(log_ratios.take(codes), offsets[nonempty])
            / lengths[nonempty]
        )
        return result


class ShardedModels:
    """Sharded models fitted on the n-gram counts that `counter` extracts from `examples`.

    Each spec in `shapes` describes one view of a text.
    """

    def __init__(
        self,
        examples: DataFrame,
        counter: NgramCounter,
        shapes: Sequence[ModelSpec],
        shard_count: int,
    ) -> None:
        self._shapes = shapes
        self._shard_count = shard_count
        self._context = examples.sparkSession.sparkContext
        partial_counts = map_batches(
            examples,
            partial(_emit_shard_counts, counter, shapes, shard_count),
            _SHARD_SCHEMA,
        )
        counts = materialize(
            map_batches(
                _repartition_by_shard(partial_counts, shard_count),
                _merge_shard_counts,
                _SHARD_SCHEMA,
            )
        )
        summaries = _repartition_by_shard(
            map_batches(counts, partial(_summarise_shards, shapes), _SHARD_SCHEMA),
            len(shapes),
        )
        unigrams = map_batches(summaries, partial(_unigrams, shapes), _SHARD_SCHEMA)
        self._unigrams = {
            row.view: _CompressedPickle(row.bytes, row.content)
            for row in unigrams.collect()
        }
        unigrams_broadcast = self._context.broadcast(self._unigrams)
        self._shards = materialize(
            map_batches(
                counts,
                partial(_fit_shard_models, shapes, unigrams_broadcast),
                _SHARD_SCHEMA,
            )
        )

        sizes = np.zeros(shard_count, np.int64)
        for shard, size in self._shards.select("shard", "bytes").collect():
            sizes[shard] += size
        first_range, *self._later = pairwise(chunk_offsets(sizes, LOAD_BYTES).tolist())
        self.first_load = self._broadcast(*first_range)

    def later_loads(self) -> Iterator[Broadcast[ShardGroup]]:
        """Broadcast any shard groups after `first_load`, destroying each when the next is requested."""
        for start, end in self._later:
            group_broadcast = self._broadcast(start, end)
            try:
                yield group_broadcast
            finally:
                group_broadcast.destroy()

    def _broadcast(self, start: int, end: int) -> Broadcast[ShardGroup]:
        rows = self._shards.where(
            col("shard").between(start, end - 1)
        ).toLocalIterator()
        shards = {
            (row.view, row.shard): _CompressedPickle(row.bytes, row.content)
            for row in rows
        }
        group = ShardGroup(self._shapes, self._shard_count, self._unigrams, shards)
        return self._context.broadcast(group)


@dataclass(frozen=True)
class _CompressedPickle:
    """A payload that stays compressed in transit and unpickles to the original value on a worker."""

    size: int
    content: bytes

    def __reduce__(self) -> tuple:
        return _deserialise, (self.size, self.content)


def _serialise_shard(view: int, shard: int, value: Any) -> list:
    content = pickle.dumps(value)
    return [
        [view],
        [shard],
        [len(content)],
        [pa.compress(content, "zstd", asbytes=True)],
    ]


def _deserialise(size: int, content: bytes) -> Any:
    return pickle.loads(pa.decompress(content, size, "zstd", asbytes=True))


def _values(batches: Batches) -> Iterator[tuple[int, int, Any]]:
    for batch in batches:
        for row in batch.to_struct_array():
            view, shard, size, content = row.as_py().values()
            yield view, shard, _deserialise(size, content)


def _repartition_by_shard(df: DataFrame, partition_count: int) -> DataFrame:
    return df.repartition(partition_count, "view", "shard").sortWithinPartitions(
        "view", "shard"
    )


def _split_by_shard(
    spec: ModelSpec, ngrams: np.ndarray, shard_count: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Return each shard id with its n-gram indices. Empty shards are still needed for backoff."""
    shards = spec.shard_of(ngrams, shard_count).astype(np.min_scalar_type(shard_count))
    order = np.argsort(shards, kind="stable")
    return enumerate(
        np.split(order, np.searchsorted(shards[order], np.arange(1, shard_count)))
    )


def _iter_merge_batches(values: Iterable) -> Iterator[list]:
    values = iter(values)
    while merge_batch := list(islice(values, _MERGE_BATCH_SIZE)):
        yield merge_batch


def _emit_shard_counts(
    counter: NgramCounter,
    shapes: Sequence[ModelSpec],
    shard_count: int,
    batches: Batches,
) -> Iterator[list]:
    for merge_batch in _iter_merge_batches(counter(batches)):
        for view, tables in enumerate(zip(*merge_batch)):
            ngrams, counts = merge_counts(tables)
            for shard, indices in _split_by_shard(shapes[view], ngrams, shard_count):
                yield _serialise_shard(
                    view, shard, NgramCounts(ngrams[indices], counts[indices])
                )


def _merge_shard_counts(batches: Batches) -> Iterator[list]:
    for (view, shard), rows in groupby(_values(batches), key=lambda row: row[:2]):
        merged = []
        for merge_batch in _iter_merge_batches(table for _, _, table in rows):
            merged = [merge_counts(merged + merge_batch)]
        yield _serialise_shard(view, shard, *merged)


def _summarise_shards(shapes: Sequence[ModelSpec], batches: Batches) -> Iterator[list]:
    """Yield each shard's contribution to the unigram continuation counts and class sizes."""
    for view, _, table in _values(batches):
        tables = derive_all_orders(shapes[view], [table])
        yield _serialise_shard(view, 0, (tables[0], class_sizes(tables)))


def _unigrams(shapes: Sequence[ModelSpec], batches: Batches) -> Iterator[list]:
    for view, rows in groupby(_values(batches), key=lambda row: row[0]):
        merged, sizes = [], 0
        for merge_batch in _iter_merge_batches(summary for _, _, summary in rows):
            tables, partial_sizes = zip(*merge_batch)
            merged = [merge_counts([*merged, *tables])]
            sizes = sum(partial_sizes, sizes)
        models = ClassModels(shapes[view]._replace(order=1), merged)
        yield _serialise_shard(view, 0, (models, GlobalStats(sizes, models.telling)))


def _fit_shard_models(
    shapes: Sequence[ModelSpec], unigrams: Broadcast, batches: Batches
) -> Iterator[list]:
    for view, shard, table in _values(batches):
        _, global_stats = unigrams.value[view]
        yield _serialise_shard(
            view, shard, ClassModels(shapes[view], [table], global_stats)
        )
