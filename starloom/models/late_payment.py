"""Late payment prediction for invoices, based mainly on the customer's payment history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    greatest,
    lit,
    log1p,
    pmod,
)

from starloom.functions.dates import lag_days
from starloom.functions.measures import zero_if_null
from starloom.models.training import positive_class_probability, with_dummy_examples
from starloom.operators.joins import keys_to_salt, lookup_join, skew_join
from starloom.plans.fact import with_order_value
from starloom.reports.receivables import with_first_payment
from starloom.sources.scratch import materialize
from starloom.sources.table import save

PAYMENT_TERM_DAYS = 30

_NUM_FOLDS = 10
_PAYMENT_HISTORY_COLUMNS = ("late_invoices", "timely_invoices")
_FEATURES = (*_PAYMENT_HISTORY_COLUMNS, "usd_amount", "invoice_lag")


def with_late_flag(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Add `is_late`, true if no payment is dated within `PAYMENT_TERM_DAYS` of the invoice."""
    is_on_time = datediff("paid_on", "invoice_date") <= PAYMENT_TERM_DAYS
    is_late = coalesce(~is_on_time, lit(True)).alias("is_late")
    return with_first_payment(invoices, payments).select(*invoices.columns, is_late)


def with_order_details(
    invoices: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Add the order's `customer_id`, `order_date` and `usd_amount`, or nulls if unmatched."""
    details = with_order_value(
        orders.select("order_number", "customer_id", "order_date"), lines
    )
    return lookup_join(invoices, details, "order_number", "left")


@dataclass(frozen=True)
class LatePaymentModel:
    """A logistic regression model with per-customer counts of late and on-time invoices."""

    regression: PipelineModel
    customer_records: DataFrame

    @classmethod
    def train(cls, invoices: DataFrame) -> LatePaymentModel:
        """Train on invoices prepared by `with_late_flag` and `with_order_details`.

        Payment history features are computed out-of-fold, using ten folds. Otherwise an invoice's
        own label would leak into its features.
        """
        fold = pmod(F.hash("invoice_number"), _NUM_FOLDS)
        invoices = with_dummy_examples(invoices, "is_late").withColumn("fold", fold)
        fold_counts = materialize(
            invoices.dropna(subset=["customer_id"])
            .groupBy("customer_id", "fold")
            .agg(
                count_if("is_late").alias("late_invoices"),
                count_if(~col("is_late")).alias("timely_invoices"),
            )
        )
        window = Window.partitionBy("customer_id")
        out_of_fold_counts = fold_counts.withColumns(
            {
                name: F.sum(name).over(window) - col(name)
                for name in _PAYMENT_HISTORY_COLUMNS
            }
        )
        hot_keys = keys_to_salt(invoices, fold_counts, "customer_id")
        examples = _with_features(
            skew_join(
                invoices,
                out_of_fold_counts,
                ["customer_id", "fold"],
                "left",
                hot=hot_keys,
            )
        )
        feature_cols = [f"log_{name}" for name in _FEATURES]
        pipeline = Pipeline(
            stages=[
                VectorAssembler(inputCols=feature_cols, outputCol="features"),
                LogisticRegression(
                    family="binomial", regParam=0.001, maxIter=25, tol=1e-4
                ),
            ]
        )
        regression = pipeline.fit(
            examples.withColumn("label", col("is_late").cast("double"))
        )
        payment_history = fold_counts.groupBy("customer_id").agg(
            *[F.sum(name).alias(name) for name in _PAYMENT_HISTORY_COLUMNS]
        )
        return cls(regression, payment_history)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LatePaymentModel:
        """Load a saved model."""
        regression = PipelineModel.load(f"{path}/regression")
        return cls(regression, spark.read.parquet(f"{path}/customer_records"))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.regression.save(f"{path}/regression")
        save(self.customer_records, f"{path}/customer_records")

    def score(self, invoices: DataFrame) -> DataFrame:
        """Add `late_probability` to invoices prepared by `with_order_details`."""
        examples = _with_features(
            lookup_join(invoices, self.customer_records, "customer_id", "left")
        )
        probability = positive_class_probability().alias("late_probability")
        return self.regression.transform(examples).select(
            *invoices.columns, probability
        )


def _with_features(invoices: DataFrame) -> DataFrame:
    """Add log-transformed features, treating nulls as 0.

    The log transform keeps outliers from blanket orders and placeholder dates from dominating.
    """
    return invoices.withColumn(
        "invoice_lag", lag_days("order_date", "invoice_date")
    ).withColumns(
        {
            f"log_{name}": log1p(greatest(zero_if_null(name), lit(0)))
            for name in _FEATURES
        }
    )
