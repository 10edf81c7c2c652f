"""Migrate an order fact table populated by another job and continue loading it incrementally."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from starloom.operators.conform import conform
from starloom.plans.warehouse import Warehouse
from starloom.schemas import fact_schema
from starloom.sources.operational import OrderSources
from starloom.sources.scratch import materialize


@dataclass(frozen=True)
class MigrationReport:
    """Counts of rows migrated, duplicates dropped and rows written by the subsequent refresh."""

    rows_taken_over: int
    doubled_rows_dropped: int
    fact_rows_written: int


def migrate_fact(
    legacy_df: DataFrame,
    sources: OrderSources,
    warehouse: Warehouse,
    legacy_lag: bool = False,
) -> MigrationReport:
    """Copy the legacy fact table into the warehouse, then add new orders and rebuild open ones.

    Exact duplicates left by overlapping runs are removed. Closed orders remain frozen. The job
    fails if an amount has more decimal places than the warehouse's money scale. The legacy table
    is never modified, and a rerun skips orders that are already stored.
    """
    deduped_df = materialize(
        conform(legacy_df, fact_schema(warehouse.money_scale)).distinct()
    )
    migrated_count = warehouse.fact.take_over(deduped_df)
    written_count = warehouse.fact.refresh(sources, legacy_lag)
    return MigrationReport(
        migrated_count, legacy_df.count() - deduped_df.count(), written_count
    )
