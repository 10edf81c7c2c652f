"""Test the models on held-out data and on small cases with known results."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from math import cos, exp, pi

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from starloom.models import queries
from starloom.models.clusters import cluster_customers
from starloom.models.demand import forecast_demand
from starloom.models.late_payment import (
    LatePaymentModel,
    with_late_flag,
    with_order_details,
)
from starloom.models.recommendations import recommend
from starloom.models.sentiment import score_sentiment, train_sentiment
from starloom.sources.operational import read_sources
from tests.support import assert_rows_equal, make_df, run_sql

PURCHASES_SQL_FRAGMENT = """
    FROM order_lines JOIN order_headers USING (order_number) JOIN products ON id = product_id
    WHERE quantity > 0
"""


@pytest.fixture(params=["large", "odd"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_late_payment_labels_auc_and_calibration(spark, data_dir):
    _, labels = run_sql(
        data_dir,
        """
        SELECT invoice_number, count(*) FILTER (payment_date <= invoice_date + 30) = 0
        FROM invoices LEFT JOIN payments USING (invoice_number)
        WHERE invoice_date BETWEEN DATE '2022-10-01' AND DATE '2023-02-28'
        GROUP BY 1
        """,
    )
    result_df = queries.predict_late_payment(spark, data_dir)
    assert_rows_equal(result_df.drop("late_probability"), labels)
    scored_pdf = result_df.toPandas()
    assert scored_pdf.late_probability.between(0, 1).all()
    if len(scored_pdf) >= 1000:
        assert compute_roc_auc(scored_pdf.is_late, scored_pdf.late_probability) >= 0.70
        assert (
            abs(scored_pdf.late_probability.mean() - scored_pdf.is_late.mean()) <= 0.08
        )


def test_saved_late_payment_model_scores_without_payments(spark, odd_dir, tmp_path):
    orders, lines, invoices, payments = read_sources(
        spark, odd_dir, "order_headers", "order_lines", "invoices", "payments"
    )
    enriched_invoices = with_order_details(invoices, orders, lines)
    model = LatePaymentModel.train(with_late_flag(enriched_invoices, payments))
    model.save(str(tmp_path))
    loaded_model = LatePaymentModel.load(spark, str(tmp_path))
    assert_rows_equal(
        loaded_model.score(enriched_invoices), model.score(enriched_invoices)
    )


def test_saved_sentiment_model_includes_text_preprocessing(spark, tmp_path):
    examples = [
        ("good net", True),
        ("not good", False),
        ("bad net", False),
        ("not bad", True),
    ] * 5
    train_df = make_df(spark, "text string, is_positive boolean", examples)
    train_sentiment(train_df).save(f"{tmp_path}/m")
    texts = ["not good", "NOT, Good!", "not bad", "unseen", "", None]
    loaded_model = PipelineModel.load(f"{tmp_path}/m")
    scored_df = score_sentiment(loaded_model, make_df(spark, "text string", zip(texts)))
    probabilities = dict(scored_df.collect())
    assert (
        probabilities["not good"]
        == probabilities["NOT, Good!"]
        < 0.5
        < probabilities["not bad"]
    )
    assert probabilities[None] == probabilities[""] == probabilities["unseen"]


def test_clustering_handles_high_cardinality_categories(spark):
    ids = spark.range(12_000)
    orders = ids.selectExpr(
        "string(id) order_number", "id % 3 customer_id", "NULL order_date"
    )
    lines = ids.selectExpr(
        "string(id) order_number", "id product_id", "1 quantity", "1 usd_amount"
    )
    products = ids.selectExpr("id", "'' AS name", "string(id) AS category")
    clusters = cluster_customers(orders, lines, products, 3)
    assert_rows_equal(
        clusters.members.drop("cluster_no"), [(n, 4000, 0.0) for n in range(3)]
    )
    assert clusters.means.count() == 12_000


def test_cluster_distances_and_explained_variance(spark, data_dir, large_dir):
    _, rows = run_sql(
        data_dir,
        f"SELECT customer_id, category {PURCHASES_SQL_FRAGMENT} AND customer_id NOT NULL AND category NOT NULL",
    )
    purchases_pdf = pd.DataFrame(rows, columns=["customer_id", "category"])
    counts = pd.crosstab(purchases_pdf.customer_id, purchases_pdf.category)
    profiles = counts.div(counts.sum(axis=1), axis=0)

    members_pdf = queries.customer_clusters(spark, data_dir).toPandas()
    result_pdf = members_pdf.set_index("customer_id").sort_index()
    assert result_pdf.line_count.to_dict() == counts.sum(axis=1).to_dict()
    assert result_pdf.cluster_no.between(0, 7).all()
    centroid_offsets = profiles - profiles.groupby(result_pdf.cluster_no).transform(
        "mean"
    )
    assert np.allclose(result_pdf.distance, np.linalg.norm(centroid_offsets, axis=1))
    assert (result_pdf.distance**2).sum() <= 0.72 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    _, rows = run_sql(
        large_dir,
        f"""SELECT DISTINCT order_date < DATE '2023-01-01', customer_id, product_id {PURCHASES_SQL_FRAGMENT}
            AND customer_id NOT NULL AND order_date NOT NULL""",
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(set)
    for is_train, customer, product in rows:
        (train if is_train else holdout)[customer].add(product)
    for row in queries.recommend_products(spark, large_dir).collect():
        recommended[row.customer_id].add(row.product_id)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    hits = baseline_hits = 0
    for customer, purchased in train.items():
        baseline = [
            p for p in best_sellers[: len(purchased) + 10] if p not in purchased
        ][:10]
        assert (
            len(recommended[customer]) == len(baseline)
            and not recommended[customer] & purchased
        )
        hits += bool(holdout[customer] & recommended[customer])
        baseline_hits += bool(holdout[customer].intersection(baseline))
    assert hits > 1.1 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(2)
    categories = {product: [None, "a", "b"][product % 3] for product in range(30)}
    lines = [
        (rng.randrange(25), min(rng.randrange(30), rng.randrange(30)))
        for _ in range(200)
    ]
    lines += [(98, product) for product in range(28)] + [
        (99, product) for product in range(30)
    ]
    product_sales = Counter(p for _, p in lines)
    category_sales = Counter(categories[p] for _, p in lines)

    expected = []
    for customer in {customer for customer, _ in lines}:
        purchased = [product for buyer, product in lines if buyer == customer]
        category_purchases = Counter(categories[product] for product in purchased)
        affinity = {
            c: (category_purchases[c] + 5 * n / len(lines)) / (len(purchased) + 5)
            for c, n in category_sales.items()
        }
        scores = [
            affinity[categories[p]] * product_sales[p] / category_sales[categories[p]]
            for p in product_sales
            if p not in purchased
        ]
        expected += [
            (customer, n, s) for n, s in enumerate(sorted(scores, reverse=True)[:4], 1)
        ]

    rows = [(customer, product, categories[product]) for customer, product in lines]
    result_df = recommend(
        make_df(spark, "customer_id long, product_id long, category string", rows), 4
    )
    assert_rows_equal(result_df.drop("product_id"), expected)


def test_forecast_reports_actuals_and_outperforms_mean_baseline(
    spark, data_dir, large_dir
):
    _, rows = run_sql(
        data_dir,
        f"""SELECT category, date_trunc('week', order_date)::DATE, sum(quantity) {PURCHASES_SQL_FRAGMENT}
            AND category NOT NULL AND order_date NOT NULL GROUP BY ALL""",
    )
    demand = Counter({(category, week): quantity for category, week, quantity in rows})
    start = date(2023, 1, 2)
    categories = {category for category, week in demand if week < start}
    weeks = [start + timedelta(weeks=n) for n in range(12)]

    result_df = queries.forecast_category_demand(spark, data_dir)
    actual_demand = [(c, week, demand[c, week]) for c in categories for week in weeks]
    assert_rows_equal(result_df.drop("forecast_quantity"), actual_demand)
    result_pdf = result_df.toPandas()
    assert (
        np.isfinite(result_pdf.forecast_quantity).all()
        and (result_pdf.forecast_quantity >= 0).all()
    )
    if data_dir == large_dir:
        past_weeks = [start - timedelta(weeks=n + 1) for n in range(104)]
        baseline = result_pdf.category.map(
            lambda category: np.mean([demand[category, w] for w in past_weeks])
        )
        error = (result_pdf.forecast_quantity - result_pdf.actual_quantity).abs().sum()
        assert error <= 0.85 * (baseline - result_pdf.actual_quantity).abs().sum()


def test_forecast_extrapolates_trend_and_seasonality_without_leakage(spark):
    def expected_demand(week):
        return round(1000 * exp(0.002 * week + 0.3 * cos(2 * pi * week * 7 / 365.25)))

    start = date(2023, 1, 2)
    rows = [
        ("seasonal", start + timedelta(weeks=week), expected_demand(week))
        for week in range(-104, 0)
    ]
    rows += [
        ("seasonal", start, 10**9),
        ("gone", date(1970, 1, 1), 5),
        ("coming", start, 5),
    ]
    rows += [("new", start - timedelta(days=1), 40)]
    purchases = make_df(spark, "category string, order_date date, quantity int", rows)
    result_pdf = forecast_demand(purchases, start).toPandas().sort_values("week_start")

    forecasts = result_pdf.groupby("category").forecast_quantity.apply(list).to_dict()
    assert forecasts == {
        "seasonal": pytest.approx(
            [expected_demand(week) for week in range(12)], rel=0.03
        ),
        "gone": [0] * 12,
        "new": pytest.approx([40] * 12),
    }


def test_forecast_uses_history_older_than_two_years(spark):
    start = date(2023, 1, 2)
    rows = [
        (category, start - timedelta(weeks=n), 10)
        for category in "ab"
        for n in range(1, 160)
    ]
    rows += [("b", start - timedelta(weeks=150), 500)]
    purchases = make_df(spark, "category string, order_date date, quantity int", rows)
    result_pdf = forecast_demand(purchases, start).toPandas()
    totals = result_pdf.groupby("category").forecast_quantity.sum()
    assert totals["a"] == pytest.approx(120) != totals["b"]


@pytest.mark.parametrize(("count", "low", "high"), [(0, 0.49, 0.51), (8, 0.5, 0.999)])
def test_sentiment_handles_empty_or_single_class_training_data(spark, count, low, high):
    train_df = make_df(
        spark, "text string, is_positive boolean", [("good", True)] * count
    )
    scored_df = score_sentiment(
        train_sentiment(train_df), make_df(spark, "text string", [("good",)])
    )
    assert low < scored_df.first().positive_probability < high
