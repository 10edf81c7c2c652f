"""Warehouse table definitions: storage paths and keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom import schemas
from starloom.plans.fact import build_order_fact
from starloom.plans.stored_fact import StoredFact
from starloom.sources.operational import OrderSources
from starloom.sources.partitions import by_key_range
from starloom.sources.table import Table


def fact_table(
    spark: SparkSession, path: str, money_scale: int = schemas.DEFAULT_MONEY_SCALE
) -> Table:
    """Return an order fact table intended for full overwrites only."""
    return Table(
        spark, path, schemas.fact_schema(money_scale), sort_by=["order_date_id"]
    )


@dataclass
class Warehouse:
    """The warehouse tables under one root location, each created on its first load.

    Fact amounts have `money_scale` decimal places; an amount with more fails the load.
    """

    spark: SparkSession
    location: str
    money_scale: int = schemas.DEFAULT_MONEY_SCALE

    @cached_property
    def dim_customer(self) -> Table:
        """Customer dimension, with one row per customer ID."""
        path = f"{self.location}/dim_customer"
        return Table(self.spark, path, schemas.DIM_CUSTOMER, ["id"], by_key_range("id"))

    @cached_property
    def dim_product(self) -> Table:
        """Product dimension, with one row per product ID."""
        return self._table("dim_product", schemas.DIM_PRODUCT, ["id"])

    @cached_property
    def dim_date(self) -> Table:
        """Date dimension, with one row per day."""
        return self._table("dim_date", schemas.DIM_DATE, ["id"])

    @cached_property
    def fact(self) -> StoredFact:
        """Order fact table, with one row per order, invoice and payment."""
        return StoredFact(
            self.spark, f"{self.location}/fact_order_accumulating", self.money_scale
        )

    @cached_property
    def run_log(self) -> Table:
        """Run log, with one row per daily run processed during catch-up."""
        return self._table("run_log", schemas.RUN_LOG, ["run_date"])

    def fact_snapshot(self, snapshot_date: date) -> Table:
        """Return the fact snapshot table for a past business date."""
        path = f"{self.location}/fact_snapshots/{snapshot_date.isoformat()}"
        return fact_table(self.spark, path, self.money_scale)

    def take_snapshot(
        self, sources: OrderSources, snapshot_date: date, legacy_lag: bool = False
    ) -> DataFrame:
        """Write and return the fact as of a business date, overwriting only that date's snapshot."""
        snapshot = self.fact_snapshot(snapshot_date)
        snapshot.overwrite(
            build_order_fact(sources.dated_by(snapshot_date), legacy_lag)
        )
        return snapshot.read()

    def star(self) -> dict[str, Table | StoredFact]:
        """Return the three star schema tables by name, creating empty ones where missing."""
        return {
            "dim_customer": self.dim_customer.create(),
            "dim_date": self.dim_date.create(),
            "fact_order_accumulating": self.fact.create(),
        }

    def _table(
        self, name: str, schema: StructType, key_columns: Sequence[str]
    ) -> Table:
        return Table(self.spark, f"{self.location}/{name}", schema, key_columns)
