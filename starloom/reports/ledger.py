"""Receivables reports based on the posted invoice and payment amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, expr, greatest, least, lit

from starloom.functions.measures import usd
from starloom.operators.frames import union_by_name
from starloom.operators.joins import skew_join
from starloom.operators.sequences import RunningSum, Sequences
from starloom.plans.fact import with_order_value
from starloom.schemas import MONEY
from starloom.sources.scratch import materialize

# Source tables for `invoice_balances`, in argument order.
LEDGER_TABLES = ("invoices", "payments", "invoice_amounts", "payment_amounts")


def invoice_balances(
    invoices: DataFrame,
    payments: DataFrame,
    invoice_amounts: DataFrame,
    payment_amounts: DataFrame,
) -> DataFrame:
    """Sum each invoice's postings into `invoiced_usd` and `paid_usd`, defaulting to 0.

    `is_complete` is true if the invoice has a date, at least one payment and no undated payments.
    """
    payment_totals = (
        payments.join(
            _sum_postings(payment_amounts, "payment_number"), "payment_number", "left"
        )
        .groupBy("invoice_number")
        .agg(
            F.sum("posted").alias("paid"),
            bool_and(col("payment_date").isNotNull()).alias("is_dated"),
        )
    )
    return (
        invoices.join(
            _sum_postings(invoice_amounts, "invoice_number"), "invoice_number", "left"
        )
        .join(payment_totals, "invoice_number", "left")
        .select(
            "invoice_number",
            "order_number",
            "invoice_date",
            usd("posted").alias("invoiced_usd"),
            usd("paid").alias("paid_usd"),
            expr("invoice_date IS NOT NULL AND is_dated IS TRUE").alias("is_complete"),
        )
    )


def find_misbilled_orders(
    orders: DataFrame, lines: DataFrame, balances: DataFrame
) -> DataFrame:
    """Return orders closed in the fact table whose ordered, invoiced and paid amounts differ."""
    billing_totals = balances.groupBy("order_number").agg(
        F.sum("invoiced_usd").alias("invoiced_usd"),
        F.sum("paid_usd").alias("paid_usd"),
        bool_and("is_complete").alias("is_complete"),
    )
    return (
        with_order_value(orders, lines)
        .join(billing_totals.where("is_complete"), "order_number")
        .select(
            "order_number",
            "customer_id",
            col("usd_amount").alias("ordered_usd"),
            "invoiced_usd",
            "paid_usd",
            usd(expr("usd_amount - invoiced_usd")).alias("unbilled_usd"),
            usd(expr("invoiced_usd - paid_usd")).alias("unpaid_usd"),
        )
        .where("unbilled_usd != 0 OR unpaid_usd != 0")
    )


def receivables_ledger(orders: DataFrame, balances: DataFrame) -> DataFrame:
    """Return each invoice's overpayment credit (`credit_usd`) and remaining open balance.

    A customer's total overpayment is allocated to their underpaid invoices oldest first (FIFO),
    with undated invoices last. Invoices without a customer neither contribute nor receive credit.
    """
    order_customers = orders.select("order_number", "customer_id")
    entries = materialize(
        skew_join(balances, order_customers, "order_number", "left").withColumns(
            {
                "shortfall": _clamp_non_negative(expr("invoiced_usd - paid_usd")),
                "is_undated": col("invoice_date").isNull(),
            }
        )
    )
    overpayments = entries.groupBy("customer_id").agg(
        F.sum(_clamp_non_negative(expr("paid_usd - invoiced_usd"))).alias("surplus")
    )
    is_credit_eligible = expr("customer_id IS NOT NULL AND shortfall > 0")
    oldest_first = ["is_undated", "invoice_date", "invoice_number"]
    sequences = Sequences.of(
        entries.where(is_credit_eligible), ["customer_id"], oldest_first
    )
    running_totals = sequences.annotate(owed=RunningSum(col("shortfall"))).rows()
    credit = least(
        "shortfall", _clamp_non_negative(expr("surplus - (owed - shortfall)"))
    )
    credited = skew_join(running_totals, overpayments, "customer_id").withColumn(
        "credit", credit
    )
    return union_by_name([credited, entries.where(~is_credit_eligible)]).select(
        "invoice_number",
        "customer_id",
        "invoiced_usd",
        "paid_usd",
        usd("credit").alias("credit_usd"),
        usd(col("shortfall") - usd("credit")).alias("open_usd"),
    )


def _sum_postings(amounts: DataFrame, key_col: str) -> DataFrame:
    return amounts.groupBy(key_col).agg(F.sum("usd_amount").alias("posted"))


def _clamp_non_negative(amount: Column) -> Column:
    return greatest(amount, lit(0)).cast(MONEY)
