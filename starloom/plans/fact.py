"""The accumulating snapshot fact table, which tracks each order through invoicing and payment.

The grain is one row per order, invoice and payment, with nulls for milestones not yet reached.
Order totals repeat on every row of the order, so summing them over the fact table overcounts; use
`with_order_value` instead.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starloom.functions.dates import date_key, lag_days
from starloom.functions.measures import line_amount, zero_if_null, usd
from starloom.operators.hot_keys import HotKeys, find_hot_keys
from starloom.operators.joins import left_join_children, lookup_join
from starloom.sources.operational import OrderSources


def is_open_row() -> Column:
    """Check whether a fact row lacks an invoice or payment date, which makes its order open."""
    return col("invoice_date_id").isNull() | col("payment_date_id").isNull()


def open_orders(fact_df: DataFrame) -> DataFrame:
    """Return the distinct order numbers of the open orders in the fact table."""
    return fact_df.where(is_open_row()).select("order_number").distinct()


def order_totals(lines: DataFrame, *extra_group_cols: Column) -> DataFrame:
    """Sum `quantity` and `usd_amount` per order, pre-aggregating line items before any join."""
    return lines.groupBy("order_number", *extra_group_cols).agg(
        F.sum("quantity").alias("quantity"), F.sum(line_amount()).alias("usd_amount")
    )


def with_order_value(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each order's value as `usd_amount`, defaulting to 0 for orders without priced lines."""
    totals = order_totals(lines).drop("quantity")
    return orders.join(totals, "order_number", "left").withColumn(
        "usd_amount", usd("usd_amount")
    )


def with_known_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Set `customer_id` to null for orders with no matching id in `customers`."""
    known_ids = (
        customers.select("id")
        .distinct()
        .selectExpr("id AS customer_id", "id AS _known_id")
    )
    joined = lookup_join(orders, known_ids, "customer_id", "left")
    return joined.withColumn("customer_id", col("_known_id")).drop("_known_id")


def join_order_documents(
    orders: DataFrame, invoices: DataFrame, payments: DataFrame
) -> DataFrame:
    """Join invoice and payment numbers and dates to the orders, at the grain of the fact table.

    `is_open` is true if any row of the order lacks an invoice or payment date. Orphaned invoices
    and payments are dropped. Payments are joined to invoices first, so that uninvoiced orders do
    not cause skew on a null invoice number.
    """
    invoices = invoices.select("invoice_number", "order_number", "invoice_date")
    payments = payments.select("payment_number", "invoice_number", "payment_date")
    hot_invoices = find_hot_keys(payments, "invoice_number")
    hot_orders = _find_hot_orders(invoices, hot_invoices)

    invoice_payments = left_join_children(
        invoices, payments, "invoice_number", hot_invoices
    )
    is_open = expr("invoice_date IS NULL OR payment_date IS NULL")
    return left_join_children(
        orders, invoice_payments, "order_number", hot_orders, is_open=is_open
    )


def assemble_fact(
    orders: DataFrame,
    totals: DataFrame,
    invoices: DataFrame,
    payments: DataFrame,
    legacy_lag: bool = False,
) -> DataFrame:
    """Build the eleven fact columns plus `is_open`, passing `customer_id` through from `orders`.

    The amount retains the decimal scale of `totals`.
    """
    headers = orders.select("order_number", "customer_id", "order_date").join(
        totals, "order_number", "left"
    )
    invoice_lag = lag_days("order_date", "invoice_date")
    payment_lag = (
        invoice_lag if legacy_lag else lag_days("invoice_date", "payment_date")
    )
    return join_order_documents(headers, invoices, payments).select(
        date_key("order_date").alias("order_date_id"),
        date_key("invoice_date").alias("invoice_date_id"),
        date_key("payment_date").alias("payment_date_id"),
        "customer_id",
        "order_number",
        "invoice_number",
        "payment_number",
        zero_if_null("quantity").alias("total_order_quantity"),
        zero_if_null("usd_amount").alias("total_order_usd_amount"),
        invoice_lag.alias("order_to_invoice_lag_days"),
        payment_lag.alias("invoice_to_payment_lag_days"),
        "is_open",
    )


def build_fact_with_state(sources: OrderSources, legacy_lag: bool = False) -> DataFrame:
    """Build the same rows as `build_order_fact`, plus the order-level `is_open` flag."""
    orders = with_known_customer(sources.orders, sources.customers)
    totals = order_totals(sources.lines)
    return assemble_fact(orders, totals, sources.invoices, sources.payments, legacy_lag)


def build_order_fact(sources: OrderSources, legacy_lag: bool = False) -> DataFrame:
    """Build the fact table for all orders in the sources.

    With `legacy_lag`, `invoice_to_payment_lag_days` repeats the order-to-invoice lag, for
    compatibility with a migrated warehouse that was populated that way.
    """
    return build_fact_with_state(sources, legacy_lag).drop("is_open")


def _find_hot_orders(invoices: DataFrame, hot_invoices: HotKeys) -> HotKeys:
    """Return salt counts for orders that are hot keys in `invoices` or have a hot invoice."""
    salt_counts = Counter(find_hot_keys(invoices, "order_number"))
    if hot_invoices:
        for invoice in invoices.where(
            col("invoice_number").isin(list(hot_invoices))
        ).collect():
            salt_counts[invoice.order_number] += hot_invoices[invoice.invoice_number]
    return salt_counts
