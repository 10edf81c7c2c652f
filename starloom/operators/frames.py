"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit
from pyspark.sql.types import StructType

from starloom.functions.dates import date_range


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).select()


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins to it."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return single_row_df(spark).select(null_cols).limit(0)


def date_series(
    spark: SparkSession, start: date, end: date, name: str = "date"
) -> DataFrame:
    """Return one row per day from `start` to `end` inclusive, or no rows if `end` is earlier."""
    days = date_range(lit(start), lit(end))
    return single_row_df(spark).select(explode(days).alias(name))
