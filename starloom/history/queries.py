"""Entry points that run the history jobs and reports on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.history import reports
from starloom.history.dimension import CUSTOMER, PRODUCT, Entity, VersionedDimension
from starloom.history.star import STAR_SOURCES, load_versioned_star
from starloom.operators.history import diff_rows
from starloom.periods import FIRST_BUSINESS_DAY, FIRST_RUN, LAST_BUSINESS_DAY
from starloom.sources.operational import (
    entered_by,
    read_source,
    read_sources,
    split_by_entry_time,
)
from starloom.sources.scratch import materialize, scratch_path


def _create_scratch_dimension(
    spark: SparkSession, entity: Entity
) -> VersionedDimension:
    return VersionedDimension(spark, scratch_path(spark, "history"), entity)


def dim_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer versions with their validity intervals."""
    dimension = _create_scratch_dimension(spark, CUSTOMER)
    dimension.merge(read_source(spark, data_dir, "customer_changes"))
    return dimension.versions.read().drop(CUSTOMER.version_key)


def merge_scd2_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff customer versions before and after merging changes entered since the first run."""
    initial_batch, late_batch = split_by_entry_time(
        read_source(spark, data_dir, "customer_changes"), FIRST_RUN
    )
    dimension = _create_scratch_dimension(spark, CUSTOMER)
    dimension.merge(initial_batch)
    before = materialize(dimension.versions.read())
    dimension.merge(late_batch)
    diff = diff_rows(before, dimension.versions.read(), dimension.versions.key)
    return diff.drop("is_current", CUSTOMER.version_key)


def dim_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product version with its surrogate keys from the latest and initial loads."""
    changes = read_source(spark, data_dir, "product_changes")
    dimension = _create_scratch_dimension(spark, PRODUCT)
    snapshots = []
    for batch in (changes.where(entered_by(FIRST_RUN)), changes):
        dimension.merge(batch)
        dimension.check_keys()
        snapshots.append(materialize(dimension.versions.read()))
    initial, latest = snapshots
    join_keys = dimension.versions.key
    initial_keys = initial.select(
        *join_keys, col("product_key").alias("first_load_key")
    )
    return latest.join(initial_keys, join_keys, "left").select(
        *join_keys,
        *PRODUCT.tracked,
        "product_key",
        col("first_load_key").isNotNull().alias("in_first_load"),
        "first_load_key",
    )


def refresh_versioned_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both dimensions of the versioned star schema and return its sales fact table."""
    sources = read_sources(spark, data_dir, *STAR_SOURCES)
    return load_versioned_star(*sources, scratch_path(spark, "versioned-star"))


def join_dim_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the customer version valid on the order date."""
    sources = read_sources(spark, data_dir, "order_headers", "customer_changes")
    return reports.join_customer_version(*sources)


def restate_late_dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders booked under the wrong segment or city due to late-arriving changes."""
    sources = read_sources(spark, data_dir, "order_headers", "customer_changes")
    return reports.find_misattributed_orders(*sources)


def sales_by_segment_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly sales by the customer's segment at order time and current segment."""
    sources = read_sources(
        spark, data_dir, "order_headers", "order_lines", "customer_changes"
    )
    return reports.sales_by_segment(*sources)


def price_realization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare charged amounts with list prices by product and month."""
    sources = read_sources(
        spark, data_dir, "order_headers", "order_lines", "product_changes"
    )
    return reports.price_realization(*sources)


def segment_headcount_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-end customers, entries and exits per segment over the business period."""
    changes = read_source(spark, data_dir, "customer_changes")
    return reports.segment_headcount(changes, FIRST_BUSINESS_DAY, LAST_BUSINESS_DAY)
