"""Interpolated Kneser-Ney language models for two text classes, smoothed with pooled counts.

Each n-gram is packed into one integer, with its last symbol in the lowest bits. See Chen and
Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).

A count table can hold several variants, each with one column per class and its own models.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

DISCOUNT = 0.75


class ModelSpec(NamedTuple):
    """Model configuration. Unigrams back off to a uniform distribution over `vocabulary` symbols.

    An n-gram is discriminative if it is at least `min_ratio` times as frequent in the second class
    as in the first, and its likelihood-ratio (G-test) statistic is at least `min_g`.
    """

    symbol_bits: int
    order: int
    vocabulary: int
    min_ratio: float
    min_g: float

    def mask(self, length: int) -> int:
        """Return the bitmask for the last `length` symbols of an n-gram."""
        return (1 << self.symbol_bits * length) - 1

    def shard_of(self, ngrams: np.ndarray, num_shards: int) -> np.ndarray:
        """Shard by the penultimate symbol, shared by all contexts and suffixes above order 1."""
        return (ngrams >> self.symbol_bits & self.mask(1)) % num_shards


class NgramCounts(NamedTuple):
    """Distinct n-grams of a single order, with one count column per class."""

    grams: np.ndarray
    counts: np.ndarray


class ClassModels:
    """Models for both classes, using raw counts at the top order and continuation counts below.

    Lower orders missing from `tables` are derived from its last table. Per-class counts are used
    only for discriminative n-grams and those with a discriminative suffix. All others use pooled
    counts, so the smaller class is not penalised for n-grams it lacks only due to data sparsity.

    If `tables` is a single shard, `global_stats` provides the cross-shard statistics. Unigrams are
    then skipped, since all shards share one unigram model.
    """

    def __init__(
        self,
        spec: ModelSpec,
        tables: Sequence[NgramCounts],
        global_stats: GlobalStats | None = None,
    ) -> None:
        self.shape, self._orders = spec, {}
        tables = derive_all_orders(spec, tables)
        sizes = global_stats.sizes if global_stats else class_sizes(tables)
        num_variants = sizes.shape[1] // 2
        self.telling = (
            list(global_stats.telling)
            if global_stats
            else [np.empty(0, np.int64)] * num_variants
        )
        for context_length in range(1 if global_stats else 0, spec.order):
            ngrams, all_counts = tables[context_length]
            effective_counts = np.zeros(all_counts.shape)
            for variant in range(num_variants):
                class_cols = _class_slice(variant)
                counts = all_counts[:, class_cols]
                pooled = counts.sum(axis=1, keepdims=True)
                scaled = _scale_to_joint_size(counts, sizes[context_length, class_cols])
                g_stat = 2 * (
                    counts * np.log(np.maximum(scaled, 1) / np.maximum(pooled, 1))
                ).sum(axis=1)
                is_discriminative = (g_stat >= spec.min_g) & (
                    scaled[:, 1] >= spec.min_ratio * scaled[:, 0]
                )
                is_discriminative |= np.isin(
                    ngrams & spec.mask(context_length), self.telling[variant]
                )
                self.telling[variant] = ngrams[is_discriminative]
                effective_counts[:, class_cols] = np.where(
                    is_discriminative[:, None], scaled, pooled
                )
            self._orders[context_length + 1] = _OrderStats(
                ngrams, effective_counts, spec.symbol_bits
            )

    def probabilities(
        self,
        ngrams: np.ndarray,
        variant: int = 0,
        unigram_models: ClassModels | None = None,
    ) -> np.ndarray:
        """Return the per-class probability of each full-order n-gram's last symbol.

        A sharded model can only score its own n-grams, and backs off to `unigram_models`.
        """

        def interpolate_order(ngrams: np.ndarray, order: int) -> np.ndarray:
            if order == 0:
                return np.full((len(ngrams), 2), 1 / self.shape.vocabulary)
            if order not in self._orders:
                return unigram_models.probabilities(ngrams, variant)
            codes, suffixes = pd.factorize(
                ngrams & self.shape.mask(order - 1), sort=True
            )
            backoff_probs = interpolate_order(suffixes, order - 1).take(codes, axis=0)
            return self._orders[order].interpolate(ngrams, backoff_probs, variant)

        return interpolate_order(ngrams, self.shape.order)


class GlobalStats(NamedTuple):
    """Cross-shard statistics: total `class_sizes` and each variant's discriminative unigrams."""

    sizes: np.ndarray
    telling: Sequence[np.ndarray]


def derive_all_orders(
    spec: ModelSpec, tables: Sequence[NgramCounts]
) -> list[NgramCounts]:
    """Derive continuation counts for missing lower orders and return all tables, unigrams first."""
    tables = list(tables)
    for order in range(spec.order - len(tables), 0, -1):
        ngrams, counts = tables[-1]
        tables.append(
            merge_counts([NgramCounts(ngrams & spec.mask(order), counts > 0)])
        )
    return tables[::-1]


def class_sizes(tables: Sequence[NgramCounts]) -> np.ndarray:
    """Return the column totals of each count table."""
    return np.array([table.counts.sum(axis=0) for table in tables])


def merge_counts(tables: Sequence[NgramCounts]) -> NgramCounts:
    """Sum counts by n-gram across tables and return them in ascending n-gram order."""
    ngrams, counts = map(np.concatenate, zip(*tables))
    distinct, group_ids = np.unique(ngrams, return_inverse=True)
    return NgramCounts(
        distinct, _downcast_counts(_sum_by_group(group_ids, counts, len(distinct)))
    )


class _OrderStats:
    """Discounted counts for one order, plus each context's total count and backoff mass."""

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, symbol_bits: int
    ) -> None:
        contexts, context_ids = np.unique(ngrams >> symbol_bits, return_inverse=True)
        discounts = np.minimum(counts, DISCOUNT)
        totals, backoff_mass = (
            _sum_by_group(context_ids, values, len(contexts))
            for values in (counts, discounts)
        )
        is_unseen = totals == 0
        totals[is_unseen] = backoff_mass[is_unseen] = 1
        self._symbol_bits = symbol_bits
        self._own = _LookupTable(
            ngrams, np.subtract(counts, discounts, out=discounts), unseen=0
        )
        self._contexts = _LookupTable(
            contexts, np.stack([totals, backoff_mass], axis=1), unseen=1
        )

    def interpolate(
        self, ngrams: np.ndarray, backoff_probs: np.ndarray, variant: int
    ) -> np.ndarray:
        totals, backoff_mass = self._contexts.get(
            ngrams >> self._symbol_bits, variant
        ).swapaxes(0, 1)
        return (self._own.get(ngrams, variant) + backoff_mass * backoff_probs) / totals


class _LookupTable:
    """Key-to-row lookup, dictionary-encoded because most n-grams are rare and share values."""

    def __init__(self, keys: np.ndarray, rows: np.ndarray, unseen: float) -> None:
        rows = np.concatenate([rows, np.full((1, *rows.shape[1:]), unseen)], dtype="f4")
        codes = np.zeros(len(rows), np.int64)
        for column in rows.reshape(len(rows), -1).view("u4").T:
            column_codes, distinct = pd.factorize(column, size_hint=1 << 10)
            codes, _ = pd.factorize(
                codes * len(distinct) + column_codes, size_hint=1 << 10
            )
        sort_order = np.argsort(keys, kind="stable")
        # Append a sentinel key that sorts last and maps to the default row for unseen keys.
        self._keys = np.append(keys[sort_order], np.iinfo(np.int64).max)
        self._codes = _downcast_counts(codes[np.append(sort_order, -1)])
        self._rows = rows[np.unique(codes, return_index=True)[1]]

    def get(self, keys: np.ndarray, variant: int) -> np.ndarray:
        indices = np.searchsorted(self._keys, keys)
        indices[self._keys[indices] != keys] = -1
        return self._rows.take(self._codes[indices], axis=0)[..., _class_slice(variant)]


def _class_slice(variant: int) -> slice:
    return slice(2 * variant, 2 * variant + 2)


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _scale_to_joint_size(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Scale each class's counts to the combined size of both classes."""
    return counts * (sizes.sum() / sizes) if sizes.all() else counts


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, num_groups) for column in values.T]
    )
