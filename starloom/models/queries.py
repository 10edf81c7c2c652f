"""Entry points that run the models on a directory of source tables.

Each trains on an earlier period and returns predictions for a later one, alongside the actual
values where available.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.functions.dates import timestamp_literal
from starloom.models.clusters import cluster_customers
from starloom.models.demand import forecast_demand
from starloom.models.late_payment import (
    LatePaymentModel,
    with_late_flag,
    with_order_details,
)
from starloom.models.recommendations import recommend
from starloom.models.sentiment import is_positive, score_sentiment, train_sentiment
from starloom.reports.sales import purchases
from starloom.sources.operational import read_source, read_sources
from starloom.sources.scratch import materialize, scratch_path
from starloom.sources.table import save

_SALES_TABLES = ("order_headers", "order_lines", "products")


def predict_late_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict late payment probability for invoices from October 2022 through February 2023.

    The model is trained on invoices through August 2022, whose labels were known by October.
    """
    orders, lines, invoices, payments = read_sources(
        spark, data_dir, "order_headers", "order_lines", "invoices", "payments"
    )
    labelled = materialize(
        with_late_flag(with_order_details(invoices, orders, lines), payments)
    )
    invoice_date = col("invoice_date")
    model = LatePaymentModel.train(labelled.where(invoice_date <= date(2022, 8, 31)))
    model.save(scratch_path(spark, "late-payment-model"))
    scored = model.score(
        labelled.where(invoice_date.between(date(2022, 10, 1), date(2023, 2, 28)))
    )
    return scored.select("invoice_number", "is_late", "late_probability")


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers by category mix, save the centroids and return the assignments."""
    clusters = cluster_customers(*read_sources(spark, data_dir, *_SALES_TABLES))
    save(clusters.means, scratch_path(spark, "cluster-means"))
    return clusters.members


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each customer's top ten recommendations, based on purchases before 2023."""
    orders, lines, products = read_sources(spark, data_dir, *_SALES_TABLES)
    train_orders = orders.dropna(subset=["customer_id"]).where(
        col("order_date") < date(2023, 1, 1)
    )
    recommendations = recommend(purchases(train_orders, lines, products))
    return save(recommendations, scratch_path(spark, "recommendations"))


def forecast_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual quantity per category for the first twelve weeks of 2023."""
    return forecast_demand(
        purchases(*read_sources(spark, data_dir, *_SALES_TABLES)), date(2023, 1, 2)
    )
