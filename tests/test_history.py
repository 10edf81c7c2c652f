"""Test persisted SCD Type 2 dimensions and the star schema built on them."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from starloom.history import star
from starloom.history.dimension import CUSTOMER, IntegrityError, VersionedDimension
from starloom.history.star import STAR_SOURCES, check_references, load_versioned_star
from starloom.operators import as_of
from starloom.sources.operational import read_sources
from tests.support import assert_rows_equal, make_df


def day(day_of_month):
    return None if day_of_month is None else datetime(2022, 1, day_of_month)


@pytest.fixture
def changes(spark):
    def make_customer_changes(*entries):
        rows = [
            (n, 7, "Tani", segment, None, None, day(change_day), day(31))
            for n, change_day, segment in entries
        ]
        return make_df(spark, "customer_changes", rows)

    return make_customer_changes


@pytest.fixture
def dimension(spark, tmp_path):
    return VersionedDimension(spark, str(tmp_path), CUSTOMER)


def assert_history(dimension, *expected_versions):
    stored_df = dimension.versions.read().select(
        "valid_from", "valid_to", "segment", "is_current"
    )
    assert_rows_equal(
        stored_df,
        [(day(start), day(end), s, end is None) for start, end, s in expected_versions],
    )


def test_late_arriving_change_turns_noop_update_into_version(dimension, changes):
    dimension.merge(changes((1, 1, "farm"), (2, 9, "farm")))
    assert_history(dimension, (1, None, "farm"))
    dimension.merge(changes((3, 5, "shop")))
    assert_history(dimension, (1, 5, "farm"), (5, 9, "shop"), (9, None, "farm"))


def test_late_arriving_correction_removes_versions(dimension, changes):
    dimension.merge(changes((1, 1, "farm"), (2, 5, "shop"), (3, 9, "farm")))
    dimension.merge(changes((4, 5, "farm")))
    assert_history(dimension, (1, None, "farm"))


def test_merge_writes_only_changed_versions_and_is_idempotent(dimension, changes):
    dimension.merge(changes(*((n, n, f"segment {n}") for n in range(1, 10))))
    batch = changes(
        (10, 20, None), (10, 20, None), (11, None, "undated"), (11, None, "undated")
    )
    assert [dimension.merge(batch) for _ in range(2)] == [2, 0]
    assert (dimension.changes.read().count(), dimension.rejected.read().count()) == (
        10,
        1,
    )


def test_merge_retry_recovers_from_failure_after_change_log_write(
    dimension, changes, monkeypatch
):
    dimension.merge(changes((1, 1, "farm")))

    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(dimension.versions, "upsert", raise_interrupted)
        dimension.merge(changes((2, 5, "shop")))
    dimension.merge(changes((2, 5, "shop")))
    assert_history(dimension, (1, 5, "farm"), (5, None, "shop"))


def test_duplicate_and_orphaned_keys_raise_integrity_error(spark, dimension, changes):
    dimension.merge(changes((1, 1, "farm")))
    dimension.check_keys()
    check_references(make_df(spark, "customer_key string", [(None,)]), dimension)
    with pytest.raises(IntegrityError):
        check_references(
            make_df(spark, "customer_key string", [("unknown",)]), dimension
        )
    dimension.versions.append(
        dimension.versions.read().withColumn("customer_id", lit(8))
    )
    with pytest.raises(IntegrityError):
        dimension.check_keys()


def test_star_reload_preserves_surrogate_keys_and_rejects_orphaned_keys(
    spark, odd_dir, tmp_path, monkeypatch
):
    sources = read_sources(spark, odd_dir, *STAR_SOURCES)
    initial_rows = load_versioned_star(*sources, str(tmp_path)).collect()
    assert_rows_equal(load_versioned_star(*sources, str(tmp_path)), initial_rows)

    build_fact = star.sales_fact
    orphaned_key = {"product_key": lit("unknown")}
    monkeypatch.setattr(
        star,
        "sales_fact",
        lambda *tables: build_fact(*tables).withColumns(orphaned_key),
    )
    with pytest.raises(IntegrityError):
        load_versioned_star(*sources, str(tmp_path))
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/fact_sales"), initial_rows)


@pytest.mark.parametrize("many_versions", [1, 32], ids=["by month", "whole"])
def test_as_of_join_matches_version_valid_at_start_of_day(
    spark, monkeypatch, many_versions
):
    monkeypatch.setattr(as_of, "MANY_VERSIONS", many_versions)
    starts = [
        day(10),
        datetime(2022, 3, 1),
        datetime(2022, 3, 31) + timedelta(microseconds=1),
    ]
    versions = [
        *zip([7] * 3, starts, [*starts[1:], None], "abc"),
        (8, day(1), None, "z"),
    ]
    expected = [
        (7, "2022-01-09", None),
        (7, "2022-01-10", "a"),
        (7, "2022-02-28", "a"),
        (7, "2022-03-01", "b"),
        (7, "2022-03-31", "b"),
        (7, "2022-04-01", "c"),
        (7, "2030-01-01", "c"),
        (7, None, None),
        (8, "2022-06-01", "z"),
        (None, "2022-06-01", None),
    ]
    df = make_df(spark, "id int, text string", [row[:2] for row in expected])
    version_schema = (
        "id int, valid_from timestamp_ntz, valid_to timestamp_ntz, state string"
    )
    dated_df = df.withColumn("day", col("text").cast("date"))
    result_df = as_of.join_as_of(
        dated_df, make_df(spark, version_schema, versions), "id", "day"
    )
    assert_rows_equal(result_df.select("id", "text", "state"), expected)
