"""Tests for the fact table audits, using hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from starloom.quality.audits import drifted_orders, key_coverage, reconcile_totals
from tests.support import assert_rows_equal, make_df


def test_reconciles_totals_with_sub_cent_precision(spark):
    """Order A has two fact rows, so a naive sum double-counts its $0.125."""
    amount = Decimal("0.125")
    order_date = date(2022, 3, 9)
    orders_df = make_df(
        spark,
        "order_number string, order_date date",
        zip("ABC", [order_date, order_date, None]),
    )
    lines_df = make_df(
        spark,
        "order_number string, quantity int, usd_amount decimal(18,3)",
        [("A", 1, amount), ("B", 1, amount), ("unknown", 1, amount)],
    )
    fact_df = make_df(
        spark,
        "order_date_id int, total_order_usd_amount decimal(38,3)",
        [*[(20220309, amount)] * 3, (None, Decimal(0))],
    )
    expected = [
        (date(2022, 3, 1), 2, 3, 2 * amount, 3 * amount, amount),
        (None, 1, 1, 0, 0, 0),
    ]
    assert_rows_equal(
        reconcile_totals(fact_df, orders_df, lines_df, money_scale=3), expected
    )
    with pytest.raises(Exception, match="0.375 does not fit fact_amount"):
        reconcile_totals(fact_df, orders_df, lines_df).collect()


def test_reports_drift_only_for_closed_orders(spark):
    schema = (
        "order_number string, invoice_date_id int, payment_date_id int,"
        " total_order_quantity long, total_order_usd_amount long"
    )
    closed_rows = [
        (order_number, 1, 1, 2, 10)
        for order_number in ("same", "repriced", "paid again", "gone")
    ]
    stored_df = make_df(
        spark, schema, [*closed_rows, ("open", 1, 1, 2, 10), ("open", 1, None, 2, 10)]
    )
    changed_rows = [
        ("repriced", 1, 1, 2, 11),
        *[("paid again", 1, 1, 2, 10)] * 2,
        ("open", 1, 1, 9, 9),
    ]
    assert_rows_equal(
        drifted_orders(
            stored_df, make_df(spark, schema, [closed_rows[0], *changed_rows])
        ),
        [
            ("repriced", 1, 1, 2, 2, 10, 11),
            ("paid again", 1, 2, 2, 2, 10, 10),
            ("gone", 1, 0, 2, 0, 10, 0),
        ],
    )


def test_foreign_keys_match_only_their_own_dimension(spark):
    schema = (
        "order_date_id int, invoice_date_id int, payment_date_id int, customer_id long"
    )
    fact_df = make_df(
        spark, schema, [(1, 7, None, 7), (1, 7, None, 1), (2, None, None, None)]
    )
    dates_df = make_df(spark, "id int", [(1,)])
    customers_df = make_df(spark, "id long", [(7,), (7,)])
    assert_rows_equal(
        key_coverage(fact_df, dates_df, customers_df),
        [
            ("order_date_id", 0, 2, 1, 1),
            ("invoice_date_id", 1, 0, 2, 1),
            ("payment_date_id", 3, 0, 0, 0),
            ("customer_id", 1, 1, 1, 1),
        ],
    )
