"""Optimization barrier that stops Catalyst from inlining expensive expressions downstream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_opaque_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if later filters or joins reference it.

    The optimizer inlines ordinary column expressions, but not those wrapped in a generator.
    """
    return df.withColumn(name, explode(array(expr)))
