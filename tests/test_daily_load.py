"""Test the daily load on six hand-computed orders, and compare backfills with daily runs."""

import re
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from starloom.operators.conform import SchemaMismatch
from starloom.periods import FIRST_RUN
from starloom.plans.fact import build_order_fact
from starloom.plans.migration import MigrationReport, migrate_fact
from starloom.plans.order_changes import OrderBook, apply_order_changes
from starloom.plans.warehouse import Warehouse
from starloom.quality.audits import repair_drift
from starloom.sources.operational import (
    OrderSources,
    read_source,
    read_sources,
    split_by_entry_time,
)
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    make_df,
    settings,
    write_sources,
)

SECOND_RUN = datetime(2022, 8, 15, 7)
EARLY = datetime(2022, 1, 1)


def make_date_and_timestamp(day):
    return date(2022, 8, day), datetime(2022, 8, day)


def make_fact_row(days, customer_id, document_numbers, quantity, amount, lags):
    date_ids = [None if day is None else 20220800 + day for day in days]
    return (*date_ids, customer_id, *document_numbers, quantity, Decimal(amount), *lags)


SOURCE_TABLES = {
    "customers": [
        (1, "Ani", EARLY),
        (1, "Ani renamed", SECOND_RUN),
        (2, "O'Neil 100%", EARLY),
        (None, "nobody", EARLY),
        (99, "entered after ordering", SECOND_RUN),
    ],
    "order_headers": [
        ("A", 1, *make_date_and_timestamp(1)),
        ("B", 1, *make_date_and_timestamp(2)),
        ("C", 2, *make_date_and_timestamp(3)),
        ("D", 2, *make_date_and_timestamp(4)),
        ("E", 99, *make_date_and_timestamp(5)),
        ("F", 1, *make_date_and_timestamp(12)),
    ],
    "order_lines": [
        ("A", 10, 2, Decimal("10.50"), EARLY),
        ("A", 20, 1, Decimal("4.00"), EARLY),
        ("B", 10, 3, Decimal("10.50"), EARLY),
        ("C", 20, 5, Decimal("4.00"), EARLY),
        ("C", 20, 1, None, EARLY),
        ("D", 10, 1, Decimal("100.00"), EARLY),
        ("F", 20, 2, Decimal("4.00"), EARLY),
    ],
    "invoices": [
        ("IA", "A", *make_date_and_timestamp(3)),
        ("IC", "C", *make_date_and_timestamp(4)),
        ("ID1", "D", *make_date_and_timestamp(5)),
        ("ID2", "D", *make_date_and_timestamp(9)),
        ("IE", "E", *make_date_and_timestamp(5)),
        ("IX", "Z", *make_date_and_timestamp(5)),
    ],
    "payments": [
        ("PA1", "IA", *make_date_and_timestamp(8)),
        ("PA2", "IA", *make_date_and_timestamp(13)),
        ("PC", "IC", *make_date_and_timestamp(14)),
        ("PD1", "ID1", *make_date_and_timestamp(6)),
        ("PD2", "ID1", *make_date_and_timestamp(10)),
        ("PE", "IE", *make_date_and_timestamp(5)),
    ],
}
CLOSED_ORDER_FACTS = [
    make_fact_row((1, 3, 8), 1, ("A", "IA", "PA1"), 3, "25.00", (2, 5)),
    make_fact_row((5, 5, 5), None, ("E", "IE", "PE"), 0, "0.00", (0, 0)),
]
OPEN_ORDER_FACTS = [
    make_fact_row((2, None, None), 1, ("B", None, None), 3, "31.50", (0, 0)),
    make_fact_row((4, 5, 6), 2, ("D", "ID1", "PD1"), 1, "100.00", (1, 1)),
    make_fact_row((4, 5, 10), 2, ("D", "ID1", "PD2"), 1, "100.00", (1, 5)),
    make_fact_row((4, 9, None), 2, ("D", "ID2", None), 1, "100.00", (5, 0)),
]
ORDER_C_UNPAID_FACT = make_fact_row(
    (3, 4, None), 2, ("C", "IC", None), 6, "20.00", (1, 0)
)
ORDER_C_PAID_FACT = make_fact_row((3, 4, 14), 2, ("C", "IC", "PC"), 6, "20.00", (1, 10))
ORDER_F_NEW_FACT = make_fact_row(
    (12, None, None), 1, ("F", None, None), 2, "8.00", (0, 0)
)
EXPECTED_AFTER_FIRST_RUN = [*CLOSED_ORDER_FACTS, *OPEN_ORDER_FACTS, ORDER_C_UNPAID_FACT]
EXPECTED_AFTER_SECOND_RUN = [
    *CLOSED_ORDER_FACTS,
    *OPEN_ORDER_FACTS,
    ORDER_C_PAID_FACT,
    ORDER_F_NEW_FACT,
]


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    return OrderSources.from_parquet(
        spark, write_sources(tmp_path_factory.mktemp("six"), SOURCE_TABLES)
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_month_read_prunes_partitions(spark, odd_dir, warehouse):
    fact = warehouse.fact
    fact.refresh(OrderSources.from_parquet(spark, odd_dir))
    assert_rows_equal(
        fact.month(2022, 8), fact.read().where("order_date_id div 100 = 202208")
    )
    partition_dirs = {path.split("/")[-2] for path in fact.month(2022, 8).inputFiles()}
    assert partition_dirs == {"order_month=202208"}
    plan = get_executed_plan(
        spark.read.parquet(fact.table.path).where("order_month = 197001")
    )
    assert re.search(r"PartitionFilters: \[[^]]*order_month#\d+ = 197001", plan)


def test_migration_preserves_sub_cent_precision_and_deduplicates(
    spark, sources, tmp_path
):
    price = lit(Decimal("0.125")).cast("decimal(19, 3)")
    sub_cent_sources = replace(
        sources, lines=sources.lines.withColumn("usd_amount", price)
    )
    legacy_df = build_order_fact(
        sub_cent_sources.entered_by(FIRST_RUN), legacy_lag=True
    )
    with pytest.raises(Exception, match="does not fit"):
        migrate_fact(legacy_df, sub_cent_sources, Warehouse(spark, f"{tmp_path}/cents"))

    warehouse = Warehouse(spark, f"{tmp_path}/mills", money_scale=3)
    reports = [
        migrate_fact(
            legacy_df.union(legacy_df), sub_cent_sources, warehouse, legacy_lag=True
        )
        for _ in range(2)
    ]
    assert reports == [MigrationReport(7, 7, 6), MigrationReport(0, 7, 5)]
    closed_order_row = make_fact_row(
        (1, 3, 8), 1, ("A", "IA", "PA1"), 3, "0.375", (2, 2)
    )
    assert warehouse.fact.read().count() == len(EXPECTED_AFTER_SECOND_RUN)
    for fact_df in (
        warehouse.fact.read(),
        warehouse.take_snapshot(sub_cent_sources, date(2022, 8, 9), True),
    ):
        assert_rows_equal(fact_df.where("order_number = 'A'"), [closed_order_row])


def test_snapshot_overwrites_only_its_own_date(sources, warehouse):
    warehouse.take_snapshot(sources, date(2022, 8, 2))
    for _ in range(2):
        assert warehouse.take_snapshot(sources, date(2022, 8, 15)).count() == 9
    assert warehouse.fact_snapshot(date(2022, 8, 2)).read().count() == 2


def test_missing_source_column_raises_schema_mismatch(spark, tmp_path):
    make_df(spark, "id long, name string", []).write.parquet(
        f"{tmp_path}/customers.parquet"
    )
    with pytest.raises(SchemaMismatch, match="entered_at"):
        read_source(spark, str(tmp_path), "customers")


def test_order_change_merge_is_idempotent_and_handles_out_of_order_batches(
    spark, odd_dir, tmp_path
):
    orders, changes = read_sources(spark, odd_dir, "order_headers", "order_changes")
    early_changes, late_changes = split_by_entry_time(changes, FIRST_RUN)
    order_book = OrderBook(spark, str(tmp_path))
    order_book.merge(late_changes)
    order_book.add_orders(orders)
    order_book.merge(early_changes)

    assert order_book.merge(late_changes) == 0
    assert_rows_equal(order_book.read(), apply_order_changes(orders, changes))
    assert_rows_equal(
        order_book.rejected.read(),
        changes.where("op NOT IN ('update', 'delete')").distinct(),
    )
