"""Star schema with SCD Type 2 customer and product dimensions and an order-product sales fact."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.functions.dates import date_key
from starloom.functions.measures import line_amount, total, total_usd
from starloom.history.dimension import (
    CUSTOMER,
    PRODUCT,
    IntegrityError,
    VersionedDimension,
)
from starloom.operators.as_of import join_as_of
from starloom.operators.concurrency import run_concurrently
from starloom.operators.joins import skew_join
from starloom.sources.table import save

# Source tables for `load_versioned_star`, in argument order.
STAR_SOURCES = ("order_headers", "order_lines", "customer_changes", "product_changes")


def load_versioned_star(
    orders: DataFrame,
    lines: DataFrame,
    customer_changes: DataFrame,
    product_changes: DataFrame,
    location: str,
) -> DataFrame:
    """Merge changes into both dimensions, then rebuild and return `fact_sales`.

    Each sale references the versions valid at 00:00 on its order date. The fact table is fully
    rebuilt because a late-arriving change can reassign any past sale to another version. Keys are
    stable across reruns. Orphaned foreign keys raise `IntegrityError` and leave the stored fact
    table unchanged.
    """
    spark = orders.sparkSession
    customers = VersionedDimension(spark, location, CUSTOMER)
    products = VersionedDimension(spark, location, PRODUCT)
    run_concurrently(
        spark,
        lambda: customers.merge(customer_changes),
        lambda: products.merge(product_changes),
    )

    def validate(staged: DataFrame) -> None:
        checks = [
            partial(check_references, staged, dim) for dim in (customers, products)
        ]
        run_concurrently(spark, *checks)

    return save(
        sales_fact(orders, lines, customers, products),
        f"{location}/fact_sales",
        validate,
    )


def sales_fact(
    orders: DataFrame,
    lines: DataFrame,
    customers: VersionedDimension,
    products: VersionedDimension,
) -> DataFrame:
    """Aggregate quantity and amount by order and product, and look up both surrogate keys."""
    sales = lines.groupBy("order_number", "product_id").agg(
        total("quantity").alias("total_quantity"),
        total_usd(line_amount()).alias("total_usd_amount"),
    )
    enriched_sales = skew_join(
        sales, _join_dimension_version(orders, customers), "order_number"
    )
    return _join_dimension_version(enriched_sales, products).select(
        "order_number",
        "product_id",
        date_key("order_date").alias("order_date_id"),
        "customer_id",
        "customer_key",
        "customer_valid_from",
        "product_key",
        "product_valid_from",
        "total_quantity",
        "total_usd_amount",
    )


def check_references(fact: DataFrame, dimension: VersionedDimension) -> None:
    """Raise `IntegrityError` if a non-null foreign key in `fact` is missing from `dimension`."""
    key = dimension.entity.version_key
    foreign_keys = fact.select(key).where(col(key).isNotNull()).distinct()
    orphan = foreign_keys.join(dimension.versions.read(), key, "left_anti").first()
    if orphan is not None:
        raise IntegrityError(
            f"{key} {orphan[key]} is in the fact but not in its dimension"
        )


def _join_dimension_version(df: DataFrame, dimension: VersionedDimension) -> DataFrame:
    entity = dimension.entity
    keys = dimension.versions.read().select(
        entity.id, entity.version_key, "valid_from", "valid_to"
    )
    return (
        join_as_of(df, keys, entity.id, "order_date")
        .withColumnRenamed("valid_from", f"{entity.name}_valid_from")
        .drop("valid_to")
    )
