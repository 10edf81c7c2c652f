"""End-to-end tests for the CLI, invoked as a scheduler would run it."""

import json
import shutil
from datetime import datetime

import pytest

from starloom.cli import main
from starloom.periods import FINAL_RUN
from starloom.plans.fact import build_order_fact
from starloom.sources.operational import OrderSources
from tests.support import assert_rows_equal, make_df


@pytest.fixture
def run(spark, capsys):
    def run_and_capture_stdout(*args):
        main(list(map(str, args)))
        return capsys.readouterr().out

    return run_and_capture_stdout


def test_warehouse_pipeline_from_initial_load_to_audit(
    spark, run, sample_dir, tmp_path
):
    path_args = ("--sources", sample_dir, "--warehouse", tmp_path)
    assert "unknown_customer" in run("validate", *path_args)
    assert "new_calendar_days=365" in run(
        "daily-load", *path_args, "--run-at", "2022-08-11T07:00"
    )
    assert "2023-04-01" in run(
        "catch-up", *path_args, "--first", "2022-08-11", "--last", "2023-04-01"
    )
    run("repair", *path_args)
    run("audit", *path_args)
    assert (
        spark.read.parquet(f"{tmp_path}/audit_key_coverage")
        .where("dangling_rows > 0")
        .isEmpty()
    )

    fact_df = spark.read.parquet(f"{tmp_path}/fact_order_accumulating")
    rebuilt_df = build_order_fact(
        OrderSources.from_parquet(spark, sample_dir).entered_by(FINAL_RUN)
    )
    assert_rows_equal(fact_df.drop("is_open", "order_month"), rebuilt_df)


def test_snapshot_and_versioned_star_report_row_counts(run, sample_dir, tmp_path):
    path_args = ("--sources", sample_dir, "--warehouse", tmp_path)
    assert "rows as of 2021-06-30" in run("snapshot", *path_args, "--day", "2021-06-30")
    assert "rows in fact_sales" in run("versioned-star", *path_args)


def test_clean_reviews_stores_valid_lines_and_quarantines_malformed_lines(
    spark, run, tmp_path
):
    # The second line is intentionally truncated.
    (tmp_path / "feed.jsonl").write_text(
        '{"id": 1, "text": "The fresh fish"}\n{"id": 2,'
    )
    options = ("--lines", "--schema", "text string", "--stop-words", "fresh")
    output = run(
        "clean-reviews", tmp_path / "feed.jsonl", "--warehouse", tmp_path, *options
    )
    assert output == "1 reviews stored, 1 quarantined\n"
    assert (
        spark.read.parquet(f"{tmp_path}/clean_review_lines").first().kept_words
        == "the fish"
    )


def test_reports_overdue_invoices_when_payment_stream_is_empty(spark, run, tmp_path):
    invoices = [
        ("old", "A", None, datetime(2022, 1, 1)),
        ("new", "B", None, datetime(2022, 3, 1)),
    ]
    make_df(spark, "invoices", invoices).write.parquet(f"{tmp_path}/invoices")
    (tmp_path / "payments").mkdir()
    path_args = (
        "--feeds",
        tmp_path,
        "--warehouse",
        tmp_path,
        "--checkpoint",
        tmp_path / "checkpoint",
    )
    assert "1 more invoices" in run(
        "stream", "overdue-invoices", *path_args, "--close-out"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/overdue_invoices").first().invoice_number
        == "old"
    )
