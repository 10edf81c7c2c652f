"""Quantity and currency expressions. Amounts remain exact decimals from source to report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from starloom.schemas import MONEY


def line_amount() -> Column:
    """Return quantity times unit price for an order line, or null if either is null."""
    return col("quantity") * col("usd_amount")


def zero_if_null(measure: Column | str) -> Column:
    """Replace null values with 0."""
    return coalesce(measure, lit(0))


def usd(amount: Column | str) -> Column:
    """Cast the amount to the warehouse's `MONEY` type, replacing null with 0."""
    return zero_if_null(amount).cast(MONEY)


def total(measure: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return zero_if_null(F.sum(measure))


def total_usd(amount: Column | str) -> Column:
    """Sum the non-null amounts and cast to `MONEY`, returning 0 if there are none."""
    return usd(F.sum(amount))
