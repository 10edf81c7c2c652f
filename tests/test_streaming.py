"""Test that streaming results match batch results, even after a failure between any two writes."""

import os
import random
import time
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from starloom.history.dimension import CUSTOMER
from starloom.plans.fact import with_order_value
from starloom.plans.order_changes import apply_order_changes
from starloom.plans.queries import fact_order_accumulating
from starloom.schemas import SOURCE_SCHEMAS, source_schema
from starloom.sources.operational import read_source, read_sources
from starloom.sources.table import Table
from starloom.streaming.dimensions import HistoryStream, NewCustomerStream
from starloom.streaming.fact import FactStream
from starloom.streaming.invoices import OverdueInvoiceStream
from starloom.streaming.job import Feeds
from starloom.streaming.reviews import RatingStream, ReviewCleaningStream
from starloom.streaming.sales import BookedSalesStream, ProductSalesStream
from tests import plain_python as plain
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    list_parquet_files,
    make_df,
    run_sql,
    read_source_records,
)


class StreamingHarness:
    """Write test rows to source directories and run streaming jobs against them."""

    def __init__(self, spark, base_dir, monkeypatch):
        self.folder = base_dir
        self.monkeypatch = monkeypatch
        self.feeds = Feeds(spark, str(base_dir))
        self.checkpoint = f"{base_dir}/checkpoint"
        self.location = f"{base_dir}/warehouse"
        for source in SOURCE_SCHEMAS:
            (base_dir / source).mkdir()

    def drop(self, source, *rows):
        file = self.folder / source / f"{uuid4()}.parquet"
        pq.write_table(make_arrow_table(SOURCE_SCHEMAS[source], rows), file)
        return file

    def received(self, source):
        return self.feeds.spark.read.schema(SOURCE_SCHEMAS[source]).parquet(
            f"{self.folder}/{source}"
        )

    def run(self, job):
        job.run(self.feeds, self.checkpoint)

    def run_with_stops(self, job):
        """Inject a failure at each table's first commit and restart the job until it succeeds."""
        original_finish = Table._finish
        interrupted_paths = set()

        def fail_first_commit(table, pending_commit):
            if table.path not in interrupted_paths:
                interrupted_paths.add(table.path)
                raise InterruptedError("stopped by the test")
            original_finish(table, pending_commit)

        with self.monkeypatch.context() as patch:
            patch.setattr(Table, "_finish", fail_first_commit)
            for restart_count in count():
                try:
                    self.run(job)
                except StreamingQueryException as exc:
                    assert "stopped by the test" in str(exc)
                else:
                    assert restart_count > 0
                    return

    def run_within_one_range(self, job, key, *tables):
        """Verify partition pruning by running the job with files outside the key's partition corrupted."""
        original_contents = {}
        for table in tables:
            key_df = make_df(
                table.spark, f"{table.partitioning.source} string", [(str(key),)]
            )
            (key_partition,) = table.partitioning.row_counts(key_df)
            other_files = list_parquet_files(table.path) - list_parquet_files(
                f"{table.path}/{key_partition}"
            )
            assert len(other_files) >= 9
            original_contents |= {file: file.read_bytes() for file in other_files}
        for file in original_contents:
            file.write_text("spoiled by the test")
        self.run(job)
        for file, content in original_contents.items():
            assert file.exists()
            file.write_bytes(content)

    def deliver_shuffled(self, job, data_dir, *sources):
        """Process the sources in three random batches, injecting failures in the second; yield after each."""
        rows_by_source = {
            source: [r.values() for r in read_source_records(data_dir, source)]
            for source in sources
        }
        for rows in rows_by_source.values():
            random.Random(7).shuffle(rows)
        for batch_index, run in enumerate([self.run, self.run_with_stops, self.run]):
            for source, rows in rows_by_source.items():
                self.drop(source, *rows[batch_index::3])
            yield run(job)


@pytest.fixture
def inbox(spark, tmp_path, monkeypatch):
    return StreamingHarness(spark, tmp_path, monkeypatch)


def at(days):
    return datetime(2022, 1, 3) + timedelta(days=days)


def test_single_payment_touches_one_fact_state_partition(spark, inbox, as_if_large):
    order_numbers = [str(n) for n in range(10**6, 2 * 10**6, 50_000)]
    order_date = at(0).date()
    inbox.drop(
        "order_headers", *[(number, 1, order_date, at(0)) for number in order_numbers]
    )
    inbox.drop(
        "invoices", *[(number, number, at(2).date(), at(0)) for number in order_numbers]
    )
    line = (order_numbers[3], 1, 3, Decimal("0.125"), at(0))
    lines_df = make_df(spark, source_schema("order_lines", 3), [line])
    lines_df.write.parquet(f"{inbox.folder}/order_lines", "append")
    job = FactStream(
        inbox.received("customers"), inbox.location, legacy_lag=True, money_scale=3
    )
    inbox.run(job)

    inbox.drop("payments", ("P", order_numbers[3], at(9).date(), at(9)))
    inbox.run_within_one_range(
        job, order_numbers[3], job.fact, job.by_order, job.by_invoice
    )
    date_ids = (20220103, 20220105, 20220112)
    expected_row = (
        *date_ids,
        None,
        order_numbers[3],
        order_numbers[3],
        "P",
        3,
        Decimal("0.375"),
        2,
        2,
    )
    assert_rows_equal(job.fact.read().dropna(subset="payment_number"), [expected_row])
    assert job.fact.read().count() == len(order_numbers)


def test_single_change_touches_one_booked_orders_partition(inbox, as_if_large):
    order_numbers = [str(n) for n in range(10**6, 2 * 10**6, 50_000)]
    inbox.drop("order_headers", *[(number, 1, None, at(0)) for number in order_numbers])
    job = BookedSalesStream(
        *map(inbox.received, ("order_headers", "order_lines")), inbox.location
    )
    job.open_books()
    inbox.drop(
        "order_changes", (1, order_numbers[3], "delete", None, None, at(1), at(1))
    )
    inbox.run_within_one_range(job, order_numbers[3], job.orders)
    assert_rows_equal(job.totals.read(), [(None, len(order_numbers) - 1, 0)])


def test_single_change_touches_one_history_partition(spark, inbox, as_if_large):
    customer_ids = range(10**6, 2 * 10**6, 50_000)
    inbox.drop(
        "customer_changes",
        *[(n, n, "a", None, None, None, at(0), at(0)) for n in customer_ids],
    )
    job = HistoryStream(spark, inbox.location)
    inbox.run(job)
    inbox.drop(
        "customer_changes", (1, customer_ids[3], "b", None, None, None, at(1), at(1))
    )
    inbox.run_within_one_range(
        job, customer_ids[3], job.dimension.versions, job.dimension.changes
    )
    assert job.dimension.versions.read().count() == len(customer_ids) + 1


def test_files_with_old_modification_times_are_processed_exactly_once(spark, inbox):
    job = ProductSalesStream(inbox.received("products"), inbox.location)
    line = ("A", 1, 2, None, at(0))
    inbox.drop("order_lines", line)
    inbox.run(job)
    for modified_at in (time.time() - timedelta(days=10).total_seconds(), 1):
        os.utime(inbox.drop("order_lines", line), (modified_at, modified_at))
    for _ in range(2):
        inbox.run(job)
        assert job.totals.read().first().line_count == 3


def test_history(spark, inbox, odd_dir):
    job = HistoryStream(spark, inbox.location)
    for _ in inbox.deliver_shuffled(job, odd_dir, "customer_changes"):
        expected_df = CUSTOMER.versions(inbox.received("customer_changes"))
        assert_rows_equal(
            job.dimension.versions.read().select(expected_df.columns), expected_df
        )


def test_booked_sales(spark, inbox, odd_dir):
    orders_df, lines_df = read_sources(spark, odd_dir, "order_headers", "order_lines")
    job = BookedSalesStream(orders_df, lines_df, inbox.location)
    for _ in inbox.deliver_shuffled(job, odd_dir, "order_changes"):
        booked_df = with_order_value(
            apply_order_changes(orders_df, inbox.received("order_changes")), lines_df
        )
        expected_df = booked_df.groupBy("order_date").agg(
            F.count("*"), F.sum("usd_amount")
        )
        assert_rows_equal(job.totals.read(), expected_df)


def test_removes_daily_total_when_no_orders_remain(inbox):
    inbox.drop("order_headers", ("A", 1, at(0).date(), at(0)), ("B", 1, None, at(0)))
    job = BookedSalesStream(
        *map(inbox.received, ("order_headers", "order_lines")), inbox.location
    )
    inbox.drop("order_changes", (2, "A", "update", 1, None, at(1), at(1)))
    inbox.run(job)
    assert_rows_equal(job.totals.read(), [(None, 2, 0)])

    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        job.run(inbox.feeds, f"{inbox.checkpoint}-new")


def test_product_sales(spark, inbox, odd_dir):
    job = ProductSalesStream(read_source(spark, odd_dir, "products"), inbox.location)
    list(inbox.deliver_shuffled(job, odd_dir, "order_lines"))
    _, expected = run_sql(
        odd_dir,
        """
        SELECT l.entered_at::DATE, product_id, category, count(*), coalesce(sum(quantity), 0),
          coalesce(sum(quantity * usd_amount::DECIMAL(28, 2)), 0)
        FROM order_lines l LEFT JOIN products ON id = product_id
        GROUP BY ALL
        """,
    )
    assert_rows_equal(job.totals.read(), expected)


def test_review_cleaning(spark, inbox, odd_dir):
    job = ReviewCleaningStream(spark, inbox.location)
    list(inbox.deliver_shuffled(job, odd_dir, "review_lines"))
    lines = read_source_records(odd_dir, "review_lines")
    assert_rows_equal(job.latest.read(), plain.latest_reviews(lines))
    assert_rows_equal(job.quarantine.read(), plain.rejected(lines))


def test_keeps_first_record_per_customer(spark, inbox):
    job = NewCustomerStream(spark, inbox.location)
    inbox.drop(
        "customers", (1, None, at(0)), (1, "Z", at(0)), (1, "a", at(0)), (1, "b", at(1))
    )
    inbox.run_with_stops(job)
    inbox.drop(
        "customers", (1, "renamed", at(900)), (2, None, at(900)), (None, "x", at(900))
    )
    inbox.run_with_stops(job)
    assert_rows_equal(job.dimension.read(), [(1, "a", at(0)), (2, None, at(900))])


def test_ratings_deduplicate_resends_and_count_edits_separately(spark, inbox):
    def make_review(row_id, rating, posted_at=at(0)):
        return row_id, 1, 5, rating, None, None, None, posted_at

    job = RatingStream(spark, inbox.location)
    inbox.drop(
        "reviews",
        make_review(1, 5),
        make_review(2, 5),
        make_review(3, 10),
        make_review(4, 4, None),
    )
    inbox.drop("reviews", make_review(5, 3, at(700)))
    inbox.run(job)
    just_before_monday = at(0) - timedelta(microseconds=1)
    inbox.drop(
        "reviews",
        make_review(6, 5),
        make_review(7, 2),
        make_review(8, 2, just_before_monday),
    )
    inbox.run_with_stops(job)

    early_windows = {
        -28: (1, 1, 2.0),
        -21: (3, 2, 3.0),
        -14: (3, 2, 3.0),
        -7: (3, 2, 3.0),
        0: (2, 1, 3.5),
    }
    windows = {**early_windows, **dict.fromkeys((679, 686, 693, 700), (1, 0, 3.0))}
    assert_rows_equal(
        job.windows.read(),
        [(5, at(start).date(), *row) for start, row in windows.items()],
    )


def test_overdue_alerts_wait_for_payment_watermark(spark, inbox):
    def make_invoice(invoice_number, day):
        return invoice_number, "order", None, at(day)

    def make_payment(invoice_number, day):
        return f"{invoice_number} {day}", invoice_number, None, at(day)

    def get_alerted_invoices():
        return sorted(row.invoice_number for row in job.alerts.read().collect())

    job = OverdueInvoiceStream(spark, inbox.location)
    inbox.drop("payments", make_payment("prepaid", -400))
    inbox.run(job)
    invoice_numbers = ("prepaid", "just in time", "paid late", "never paid")
    inbox.drop("invoices", *(make_invoice(number, 0) for number in invoice_numbers))
    inbox.drop(
        "invoices",
        make_invoice("later", 40),
        make_invoice("due at last", 70),
        make_invoice("last", 100),
    )
    inbox.run(job)
    assert get_alerted_invoices() == []

    inbox.drop(
        "payments",
        make_payment("just in time", 30),
        make_payment("paid late", 31),
        make_payment(None, 50),
    )
    inbox.run_with_stops(job)
    assert get_alerted_invoices() == ["never paid", "paid late"]

    assert [job.close_out(), job.close_out()] == [1, 0]
    inbox.drop(
        "payments", make_payment("later", 100), make_payment("just in time", 100)
    )
    inbox.run(job)
    assert get_alerted_invoices() == ["later", "never paid", "paid late"]


def test_processes_backlog_in_bounded_micro_batches(spark, inbox):
    for customer_id in range(3):
        inbox.drop("customers", (customer_id, None, at(0)))
    job = NewCustomerStream(spark, inbox.location)
    job.run(Feeds(spark, inbox.feeds.folder, max_batch_bytes=1), inbox.checkpoint)
    commit_files = list(inbox.folder.glob("checkpoint/commits/[0-9]"))
    assert len(commit_files) == job.dimension.read().count() == 3
