"""Weekly demand forecasting per category, based on trend and yearly seasonality."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    datediff,
    floor,
    least,
    lit,
    map_from_entries,
    pandas_udf,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from starloom.functions.measures import zero_if_null
from starloom.periods import PLACEHOLDER_DATE

_WEEKS_PER_YEAR = 365.25 / 7
_HARMONICS = 3

# Shrinks trend and seasonality towards zero, so a short history yields a forecast near its mean.
_RIDGE_PENALTY = 0.5
_FIT_ITERATIONS = 25


def forecast_demand(
    purchases: DataFrame, first_week: date, num_weeks: int = 12
) -> DataFrame:
    """Return forecast and actual quantity per category for `num_weeks` weeks from `first_week`.

    `first_week` must be a Monday, and `purchases` needs `category`, `order_date` and `quantity`.
    Only categories sold before `first_week` are forecast, each from its full prior history. Rows
    with the placeholder date belong to no real week and are excluded from training. Spark
    aggregates the lines by category and week, and each series is fitted on the executors.
    """
    if first_week.weekday() != 0:
        raise ValueError(f"weeks start on Monday, which {first_week} is not")
    week_offset = floor(datediff("order_date", lit(first_week)) / 7).cast("int")
    is_real_date = col("order_date") != PLACEHOLDER_DATE
    series = (
        purchases.where(col("category").isNotNull() & (week_offset < num_weeks))
        .groupBy("category", week_offset.alias("week"))
        .agg(F.sum(when(is_real_date, col("quantity"))).alias("quantity"))
        .groupBy("category")
        .agg(
            F.min("week").alias("first_sold"),
            F.min(when(col("quantity").isNotNull(), col("week"))).alias("first_known"),
            map_from_entries(collect_list(struct("week", "quantity"))).alias("demand"),
        )
        .where(col("first_sold") < 0)
    )
    past_weeks = sequence(least("first_known", lit(-1)), lit(-1))
    forecast = _make_forecaster(num_weeks)(transform(past_weeks, _demand_for_week))
    return (
        series.withColumn("forecast", forecast)
        .select(
            "category",
            "demand",
            posexplode("forecast").alias("week", "forecast_quantity"),
        )
        .select(
            "category",
            date_add(lit(first_week), 7 * col("week")).alias("week_start"),
            _demand_for_week(col("week")).alias("actual_quantity"),
            "forecast_quantity",
        )
    )


def _demand_for_week(week: Column) -> Column:
    return zero_if_null(try_element_at("demand", week))


def _make_forecaster(num_weeks: int):
    """Build a pandas UDF that forecasts a series by Poisson regression on trend and Fourier terms.

    The UDF is a closure, so executors need only NumPy and pandas to run it.
    """

    def fit_predict(history: np.ndarray) -> np.ndarray:
        mean_demand = history.mean()
        if mean_demand == 0:
            return np.zeros(num_weeks)
        years = np.arange(-len(history), num_weeks) / _WEEKS_PER_YEAR
        angles = 2 * np.pi * np.outer(years, np.arange(1, _HARMONICS + 1))
        features = np.column_stack(
            [np.ones_like(years), years, np.sin(angles), np.cos(angles)]
        )
        x_train = features[: len(history)]
        x_future = features[len(history) :]
        penalty = _RIDGE_PENALTY * np.diag(np.arange(features.shape[1]) > 0)
        weights = np.zeros(features.shape[1])
        for _ in range(_FIT_ITERATIONS):
            fitted = np.exp(x_train @ weights)
            gradient = x_train.T @ (history / mean_demand - fitted) - penalty @ weights
            step = np.linalg.solve((x_train.T * fitted) @ x_train + penalty, gradient)
            weights += step / max(1.0, np.abs(x_train @ step).max())
        return mean_demand * np.exp(x_future @ weights)

    @pandas_udf("array<double>")
    def forecast(histories: pd.Series) -> pd.Series:
        return histories.map(fit_predict)

    return forecast
