"""Persisted SCD Type 2 dimensions with incremental merges that handle late-arriving changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starloom.operators.concurrency import run_concurrently
from starloom.operators.history import (
    diff_rows,
    has_key_and_timestamp,
    surrogate_key,
    build_scd2_versions,
)
from starloom.operators.joins import semi_join_keys
from starloom.schemas import BOOLEAN, SOURCE_SCHEMAS, STRING, TIMESTAMP, schema_of
from starloom.sources.loads import append_new_rows
from starloom.sources.partitions import by_key_range
from starloom.sources.scratch import cached
from starloom.sources.table import Table


class IntegrityError(RuntimeError):
    """Raised when stored keys violate uniqueness or referential integrity."""


@dataclass(frozen=True)
class Entity:
    """A dimension entity and the tracked attributes whose changes create a new version."""

    name: str
    tracked: tuple[str, ...]
    change_schema: StructType

    @property
    def id(self) -> str:
        """Name of the natural key column, which identifies an entity."""
        return f"{self.name}_id"

    @property
    def version_key(self) -> str:
        """Name of the surrogate key column, which identifies a version."""
        return f"{self.name}_key"

    def versions(self, changes: DataFrame) -> DataFrame:
        """Build SCD Type 2 versions from change records."""
        return build_scd2_versions(changes, self.id, self.tracked)


CUSTOMER = Entity(
    "customer", ("name", "segment", "city"), SOURCE_SCHEMAS["customer_changes"]
)
PRODUCT = Entity(
    "product", ("name", "category", "list_price"), SOURCE_SCHEMAS["product_changes"]
)


class VersionedDimension:
    """An SCD Type 2 dimension, stored as three tables under `location`.

    `versions` is the dimension table. `changes` is the full change log, retained because a
    late-arriving change can turn a previously loaded no-op update into a new version. `rejected`
    holds changes with a missing natural key or timestamp.
    """

    def __init__(self, spark: SparkSession, location: str, entity: Entity) -> None:
        self.entity = entity
        log_schema = entity.change_schema
        schema = schema_of(
            **{entity.id: log_schema[entity.id].dataType},
            valid_from=TIMESTAMP,
            valid_to=TIMESTAMP,
            **{name: log_schema[name].dataType for name in entity.tracked},
            is_current=BOOLEAN,
            **{entity.version_key: STRING},
        )
        prefix = f"{location}/dim_{entity.name}"
        partitioning = by_key_range(entity.id)
        key_cols = [entity.id, "valid_from"]
        self.versions = Table(
            spark, f"{prefix}_versions", schema, key_cols, partitioning
        )
        self.changes = Table(
            spark,
            f"{prefix}_changes",
            log_schema,
            [entity.id, "change_id"],
            partitioning,
        )
        self.rejected = Table(
            spark, f"{prefix}_rejected_changes", log_schema, ["change_id"]
        )

    def merge(self, batch: DataFrame) -> int:
        """Merge a batch of changes and return the number of versions written.

        Only entities in the batch are recomputed, from the partitions containing their keys, and
        only changed versions are counted. The merge is idempotent, even after an interrupted run.
        """
        is_valid = has_key_and_timestamp(self.entity.id)
        valid_changes = batch.where(is_valid)
        run_concurrently(
            self.versions.spark,
            lambda: append_new_rows(self.rejected, batch.where(~is_valid).distinct()),
            lambda: append_new_rows(self.changes, valid_changes.distinct()),
        )
        if not self.versions.exists():
            return self.versions.append(self._keyed(self.changes.read()))
        with cached(valid_changes.select(self.entity.id).distinct()) as affected_keys:
            return self._revise(affected_keys)

    def check_keys(self) -> None:
        """Raise `IntegrityError` if two stored versions share a surrogate key."""
        key = self.entity.version_key
        duplicate = (
            self.versions.read().groupBy(key).count().where(col("count") > 1).first()
        )
        if duplicate is not None:
            raise IntegrityError(
                f"{duplicate['count']} versions share {key} {duplicate[key]}"
            )

    def _revise(self, affected_keys: DataFrame) -> int:
        before = semi_join_keys(self.versions.read_near(affected_keys), affected_keys)
        after = self._keyed(
            semi_join_keys(self.changes.read_near(affected_keys), affected_keys)
        )
        outcome = col("outcome")
        changed_versions = diff_rows(before, after, self.versions.key).where(
            outcome != "unchanged"
        )
        return self.versions.upsert(changed_versions, delete_when=outcome == "removed")

    def _keyed(self, changes: DataFrame) -> DataFrame:
        return self.entity.versions(changes).withColumns(
            {
                "is_current": col("valid_to").isNull(),
                self.entity.version_key: surrogate_key(self.entity.id),
            }
        )
