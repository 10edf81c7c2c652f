"""Shared helpers for model training and scoring."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit

from starloom.operators.frames import single_row_df, union_by_name


def with_dummy_examples(examples: DataFrame, label_col: str) -> DataFrame:
    """Append one dummy row per boolean value of `label_col`, with all other columns null.

    This allows a classifier to be trained even on empty or single-class input.
    """
    dummies = single_row_df(examples.sparkSession).select(
        explode(lit([False, True])).alias(label_col)
    )
    return union_by_name([examples, dummies])


def positive_class_probability() -> Column:
    """Return a binary classifier's predicted probability for label 1."""
    return vector_to_array(col("probability"))[1]
