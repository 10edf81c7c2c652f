"""Test that sketches and samples stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import mean

import pytest

from starloom.reports import queries
from starloom.reports.estimates import audit_sample
from starloom.reviews.queries import approx_frequent_terms
from starloom.reviews.words import frequent_terms
from starloom.sources.operational import read_source
from tests import plain_python as plain
from tests.support import (
    assert_rows_equal,
    make_df,
    sort_rows,
    run_sql,
    read_source_records,
)


@pytest.fixture(params=["large", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def assert_dominant_terms(result_df, texts):
    counts = Counter(
        w for text in texts for w in plain.tokens(text) if w not in plain.STOP_WORDS
    )
    total, rows = counts.total(), result_df.collect()
    assert {term for term, n in counts.items() if n >= 0.005 * total} <= {
        row.term for row in rows
    }
    for term, estimate, total_tokens in rows:
        assert counts[term] >= 0.004 * total
        assert abs(estimate - counts[term]) <= 0.001 * total
        assert total_tokens == total


def test_approx_distinct_customers_within_error_bounds(spark, data_dir):
    _, rows = run_sql(
        data_dir,
        """
        SELECT product_id, period, count(*), count(DISTINCT customer_id)
        FROM order_lines JOIN order_headers USING (order_number),
          unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) p(period)
        WHERE product_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
        GROUP BY ALL
        """,
    )
    exact_counts = {row[:3]: row[3] for row in rows}
    estimates = queries.approx_distinct_customers(spark, data_dir).collect()
    approx_counts = {row[:3]: row[3] for row in estimates}
    assert approx_counts.keys() == exact_counts.keys()
    errors = [
        (abs(approx_counts[key] - exact), exact) for key, exact in exact_counts.items()
    ]
    assert all(error <= max(0.15 * exact, 4) for error, exact in errors)
    assert sum(error <= max(0.05 * exact, 2) for error, exact in errors) >= 0.99 * len(
        errors
    )


def test_approx_order_value_quantiles_within_error_bounds(spark, data_dir):
    _, rows = run_sql(
        data_dir,
        """
        SELECT strftime(order_date, '%Y-%m'),
          coalesce(sum(quantity * usd_amount::DECIMAL(28, 2)), 0)
        FROM order_headers LEFT JOIN order_lines USING (order_number)
        WHERE order_date IS NOT NULL
        GROUP BY order_number, order_date
        ORDER BY 2
        """,
    )
    values_by_period = defaultdict(list)
    for month, value in rows:
        values_by_period[month].append(value)
        values_by_period["all"].append(value)

    quantiles = queries.approx_order_value_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 5 * len(values_by_period)
    for period, percentile, count, estimate in quantiles:
        min_rank = bisect_left(values_by_period[period], estimate) + 1
        max_rank = bisect_right(values_by_period[period], estimate)
        tolerance = count / 1000 + 1
        assert count == len(values_by_period[period])
        assert min_rank <= max_rank, f"{estimate} is the value of no order"
        assert min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance


def test_approx_frequent_terms_within_error_bounds(spark, data_dir):
    texts = [review["text"] for review in read_source_records(data_dir, "reviews")]
    assert_dominant_terms(approx_frequent_terms(spark, data_dir), texts)


def test_frequent_terms_when_vocabulary_exceeds_sketch_capacity(spark):
    def make_text(n):
        rare_terms = [f"w{n}x{k}" for k in range(196)]
        return " ".join(
            [*rare_terms, "often", "often", "just", "almost" if n % 10 < 7 else f"y{n}"]
        )

    texts = [make_text(n) for n in range(600)]
    reviews = make_df(spark, "text string", zip(texts)).repartition(3)
    assert_dominant_terms(frequent_terms(reviews), texts)


def test_audit_sample_is_uniform_and_weighted(spark, data_dir):
    orders_by_month = defaultdict(list)
    for order in read_source_records(data_dir, "order_headers"):
        order_date = order["order_date"]
        orders_by_month[order_date and order_date.replace(day=1)].append(
            order["order_number"]
        )
    orders_by_month = {
        month: sorted(numbers) for month, numbers in orders_by_month.items()
    }

    sample = queries.sample_orders_for_audit(spark, data_dir).collect()
    assert len({row.order_number for row in sample}) == len(sample)
    expected_sizes = {
        month: min(25, len(numbers)) for month, numbers in orders_by_month.items()
    }
    assert Counter(row.order_month for row in sample) == expected_sizes
    assert sum(row.weight for row in sample) == pytest.approx(
        sum(map(len, orders_by_month.values()))
    )
    relative_ranks = [
        (orders_by_month[r.order_month].index(r.order_number) + 0.5) / r.month_orders
        for r in sample
    ]
    assert len(sample) < 500 or 0.44 < mean(relative_ranks) < 0.56


def test_audit_sample_depends_on_seed_not_partitioning(spark, sample_dir):
    orders = read_source(spark, sample_dir, "order_headers")
    sample = audit_sample(orders, seed=5).collect()
    assert_rows_equal(
        audit_sample(orders.repartition(7, "customer_id"), seed=5), sample
    )
    assert sort_rows(audit_sample(orders, seed=6).collect()) != sort_rows(sample)
