"""Test report boundary conditions on a few orders with hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from starloom.reports import queries
from tests.support import assert_rows_equal, write_sources

ENTRY_TIME = datetime(2021, 1, 1)
YEAR_END = date(2022, 12, 31)


def before_year_end(days):
    return None if days is None else YEAR_END - timedelta(days=days)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that writes the source tables and runs a query on them.

    Each order includes its amount. Document dates are given as days before YEAR_END.
    """

    def run_report(query, orders, invoices=(), payments=(), **postings):
        def resolve_dates(rows):
            return [(*row[:2], before_year_end(row[2]), ENTRY_TIME) for row in rows]

        tables = {
            "order_headers": resolve_dates(orders),
            "order_lines": [
                (order[0], 1, 1, Decimal(order[3]), ENTRY_TIME) for order in orders
            ],
            "invoices": resolve_dates(invoices),
            "payments": resolve_dates(payments),
        }
        for table_name, rows in postings.items():
            tables[table_name] = [
                (n, number, Decimal(usd)) for n, (number, usd) in enumerate(rows)
            ]
        return query(spark, write_sources(tmp_path, tables))

    return run_report


def test_aging_puts_30_and_31_days_in_different_buckets(report):
    orders = [
        (number, 1, 99, amount) for number, amount in zip("ABCDE", (1, 2, 4, 8, 16))
    ]
    invoices = [
        ("A1", "A", 30),
        ("B1", "B", 31),
        ("B2", "B", 0),
        ("C1", "C", 91),
        ("D1", "D", 5),
    ]
    payments = [("P", "C1", -1), ("Q", "D1", 0), ("R", "A1", None)]
    result_df = report(
        queries.receivables_aging, orders, [*invoices, ("E1", "E", -1)], payments
    )
    buckets = [("0-30", 1, 1, 1, 30), ("31-60", 1, 2, 2, 31), ("91+", 1, 1, 4, 91)]
    assert_rows_equal(result_df, [(1, *bucket) for bucket in buckets])


def test_order_paid_before_invoicing_never_awaits_payment(report):
    orders = [("A", 1, 4, 1), ("B", 1, 4, 10)]
    invoices = [("A1", "A", 1), ("B1", "B", 3)]
    payments = [("P", "A1", 2), ("Q", "B1", 0)]
    result_df = report(queries.open_order_backlog_daily, orders, invoices, payments)
    no_backlog = (0, 0, 0, 0)
    only_b_unpaid = (0, 1, 0, 10)
    expected_by_day = [
        no_backlog,
        (2, 0, 11, 0),
        (1, 1, 1, 10),
        only_b_unpaid,
        only_b_unpaid,
        no_backlog,
    ]
    assert_rows_equal(
        result_df.where(result_df.snapshot_date.between(before_year_end(5), YEAR_END)),
        [(before_year_end(5 - n), *row) for n, row in enumerate(expected_by_day)],
    )


def test_tied_customers_get_equal_rfm_scores(report):
    orders = [
        ("A", 1, 9, 5),
        ("B", 2, 9, 5),
        ("C", 3, 9, 7),
        ("D", 4, 0, 3),
        ("E", 4, 20, 4),
    ]
    assert_rows_equal(
        report(queries.customer_rfm_scores, orders),
        [
            (1, 99, 1, 5, 1, 1, 1),
            (2, 99, 1, 5, 1, 1, 1),
            (3, 99, 1, 7, 1, 1, 3),
            (4, 90, 2, 7, 4, 4, 3),
        ],
    )


def test_overpayment_is_allocated_to_oldest_underpaid_invoices_of_same_customer(report):
    result_df = report(
        queries.build_receivables_ledger,
        orders=[("A", 1, 99, 0), ("B", None, 99, 0)],
        invoices=[
            ("over", "A", 1),
            ("b", "A", 9),
            ("a", "A", 9),
            ("?", "A", None),
            ("x", "B", 9),
        ],
        payments=[("P", "over", 0), ("Q", "a", 0), ("R", "x", 0)],
        invoice_amounts=[
            ("over", 5),
            ("a", 10),
            ("a", -2),
            ("b", 6),
            ("?", 3),
            ("x", 1),
        ],
        payment_amounts=[("P", 14), ("Q", 3), ("R", 50)],
    )
    assert_rows_equal(
        result_df,
        [
            ("over", 1, 5, 14, 0, 0),
            ("a", 1, 8, 3, 5, 0),
            ("b", 1, 6, 0, 4, 2),
            ("?", 1, 3, 0, 0, 3),
            ("x", None, 1, 50, 0, 0),
        ],
    )


def test_billing_audit_reports_only_complete_orders_off_by_at_least_one_cent(report):
    result_df = report(
        queries.audit_order_billing,
        orders=[(number, None, 9, "10.00") for number in ("right", "short", "undated")],
        invoices=[("I", "right", 5), ("J", "short", 5), ("K", "undated", 5)],
        payments=[("P", "I", 1), ("Q", "J", 1), ("R", "J", 1), ("S", "K", None)],
        invoice_amounts=[("I", 10), ("J", "9.99"), ("K", 1)],
        payment_amounts=[("P", 10), ("Q", 6), ("R", 6)],
    )
    assert_rows_equal(
        result_df,
        [("short", None, *map(Decimal, ("10", "9.99", "12", "0.01", "-2.01")))],
    )
