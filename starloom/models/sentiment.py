"""Binary sentiment classification of reviews, using only their text."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from starloom.functions.text import TOKEN_PATTERN
from starloom.models.training import positive_class_probability, with_dummy_examples

# Feature hashing keeps the model size independent of the vocabulary size.
_NUM_FEATURES = 1 << 16


def is_positive() -> Column:
    """Return true for a rating of 4 or 5, false for 1 or 2, and null otherwise."""
    rating = col("rating")
    return when(rating.isin(4, 5), True).when(rating.isin(1, 2), False)


def train_sentiment(labelled: DataFrame) -> PipelineModel:
    """Train a classifier on `text` and a non-null `is_positive` label.

    Text preprocessing is part of the returned pipeline, so it is saved with the model. Bigrams are
    included as features to capture negation.
    """
    examples = with_dummy_examples(labelled, "is_positive")
    pipeline = Pipeline(
        stages=[
            _add_column_transformer("lower(coalesce(text, '')) AS _text"),
            RegexTokenizer(
                inputCol="_text",
                outputCol="_words",
                pattern=TOKEN_PATTERN,
                gaps=False,
                toLowercase=False,
            ),
            NGram(inputCol="_words", outputCol="_pairs"),
            _add_column_transformer("concat(_words, _pairs) AS _terms"),
            HashingTF(
                inputCol="_terms",
                outputCol="features",
                numFeatures=_NUM_FEATURES,
                binary=True,
            ),
            LogisticRegression(
                family="binomial",
                regParam=0.005,
                standardization=False,
                maxIter=30,
                tol=1e-4,
            ),
        ]
    )
    return pipeline.fit(
        examples.select("text", col("is_positive").cast("double").alias("label"))
    )


def score_sentiment(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Add a non-null `positive_probability` to a DataFrame with a `text` column."""
    probability = positive_class_probability().alias("positive_probability")
    return model.transform(reviews).select(*reviews.columns, probability)


def _add_column_transformer(column_expr: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {column_expr} FROM __THIS__")
