"""Tests for market basket analysis against brute-force results, including large-basket handling."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations
from math import ceil

import numpy as np
import pytest

from starloom.baskets import contents, pairs, queries
from starloom.baskets.centrality import compute_copurchase_rank
from starloom.baskets.itemsets import find_frequent_itemsets
from starloom.operators import sizes
from tests.support import assert_rows_equal, make_df, settings, read_source_records


def read_baskets(data_dir):
    baskets = defaultdict(set)
    for line in read_source_records(data_dir, "order_lines"):
        if line["order_number"] is not None and line["product_id"] is not None:
            baskets[line["order_number"]].add(line["product_id"])
    return list(baskets.values())


def make_order_lines_df(spark, baskets):
    rows = [(str(n), item) for n, basket in enumerate(baskets) for item in basket]
    edge_case_rows = [(None, 1), ("0", None), rows[0], *[rows[-1]] * 9]
    return make_df(spark, "order_number string, product_id long", rows + edge_case_rows)


def expected_pairs(baskets, min_support):
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    return [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= min_support
    ]


def expected_itemsets(baskets):
    min_support = max(5, ceil(len(baskets) / 1000))
    itemsets = []

    def extend_itemset(items, supporting_baskets):
        if len(items) > 1:
            itemsets.append(
                (",".join(map(str, items)), len(items), len(supporting_baskets))
            )
        for item, count in Counter(
            item for basket in supporting_baskets for item in basket
        ).items():
            if count >= min_support and (not items or item > items[-1]):
                extend_itemset(
                    [*items, item],
                    [basket for basket in supporting_baskets if item in basket],
                )

    extend_itemset([], baskets)
    return itemsets


def expected_ranks(baskets, iterations=20):
    products = sorted(
        {item for basket in baskets if len(basket) > 1 for item in basket}
    )
    product_index = {product: n for n, product in enumerate(products)}
    weights = np.zeros((len(products), len(products)))
    for basket in baskets:
        for a, b in permutations(basket, 2):
            weights[product_index[a], product_index[b]] += 1
    scores = uniform = np.ones(len(products)) / max(len(products), 1)
    for _ in range(iterations):
        scores = 0.15 * uniform + 0.85 * weights @ (scores / weights.sum(axis=1))
    return zip(products, (weights > 0).sum(axis=1).tolist(), scores.tolist())


@pytest.fixture
def mixed_baskets(monkeypatch):
    monkeypatch.setattr(contents, "MAX_SMALL_LINES", 4)
    monkeypatch.setattr(pairs, "TILE_SIZE", 4)
    rng = random.Random(3)
    products = [-7, 2**62, *range(150)]
    small_baskets = [
        set(rng.sample(products[:12], size)) for size in [1, 2, 3, 4, 5, 6] * 15
    ]
    return [
        *small_baskets,
        *(set(rng.sample(products, size)) for size in (20, 40, 100, 152)),
        {999},
    ]


def test_frequent_itemsets_match_brute_force(spark, data_dir):
    assert_rows_equal(
        queries.frequent_product_sets(spark, data_dir),
        expected_itemsets(read_baskets(data_dir)),
    )


def test_copurchase_rank_matches_reference_pagerank(spark, data_dir):
    ranks_df = queries.product_copurchase_rank(spark, data_dir)
    assert_rows_equal(ranks_df, expected_ranks(read_baskets(data_dir)))


@pytest.mark.parametrize("least", [1, 3, 6])
def test_pair_counts_are_exact_for_large_baskets(spark, mixed_baskets, least):
    actual_df = pairs.compute_copurchase_lift(
        make_order_lines_df(spark, mixed_baskets), least
    )
    assert_rows_equal(actual_df, expected_pairs(mixed_baskets, least))


def test_pair_counts_are_exact_when_dense_baskets_span_multiple_bitmasks(
    spark, mixed_baskets
):
    rng = random.Random(8)
    baskets = [*(set(rng.sample(range(150), 30)) for _ in range(150)), *mixed_baskets]
    assert_rows_equal(
        pairs.compute_copurchase_lift(make_order_lines_df(spark, baskets)),
        expected_pairs(baskets, 3),
    )


def test_frequent_itemsets_are_exact_for_large_baskets(spark, mixed_baskets):
    assert_rows_equal(
        find_frequent_itemsets(make_order_lines_df(spark, mixed_baskets)),
        expected_itemsets(mixed_baskets),
    )


def test_copurchase_rank_with_hub_nodes_and_broadcast_joins_disabled(
    spark, mixed_baskets, monkeypatch
):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_ROWS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ranks_df = compute_copurchase_rank(
            make_order_lines_df(spark, mixed_baskets), iterations=3
        )
        assert_rows_equal(ranks_df, expected_ranks(mixed_baskets, iterations=3))


def test_two_very_large_baskets_do_not_cause_pair_explosion(spark):
    large_basket = set(range(60_000))
    actual_df = pairs.compute_copurchase_lift(
        make_order_lines_df(
            spark, [large_basket, large_basket, {1, 2}, *({n} for n in large_basket)]
        )
    )
    assert_rows_equal(actual_df.drop("lift"), [(1, 2, 3, 4, 4)])
