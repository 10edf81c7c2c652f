"""Order-to-cash and accounts receivable reports.

Payments are pre-aggregated to one row per invoice, and invoices to one row per order, before
joining. Window functions run only on daily aggregates, so the date range bounds partition size.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    dayofmonth,
    desc,
    greatest,
    inline,
    last_day,
    least,
    lit,
    posexplode,
    product,
    struct,
    when,
    year,
)

from starloom.functions.dates import month_start
from starloom.functions.measures import total, total_usd, usd
from starloom.operators.frames import date_series, union_by_name
from starloom.operators.joins import lookup_join
from starloom.plans.fact import with_order_value


def with_first_payment(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Add `has_payment` and `paid_on` (the earliest non-null payment date) to each invoice."""
    first_payments = payments.groupBy("invoice_number").agg(
        F.min("payment_date").alias("paid_on"), lit(True).alias("has_payment")
    )
    return invoices.join(first_payments, "invoice_number", "left").fillna(
        {"has_payment": False}
    )


def funnel(
    orders: DataFrame, lines: DataFrame, invoices: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return order count and value by order month and stage: uninvoiced, unpaid, partly paid, paid."""
    payment_status = (
        with_first_payment(invoices, payments)
        .groupBy("order_number")
        .agg(
            bool_or("has_payment").alias("any_paid"),
            bool_and("has_payment").alias("all_paid"),
        )
    )
    stage = (
        when(col("any_paid").isNull(), "uninvoiced")
        .when(col("all_paid"), "paid")
        .when(col("any_paid"), "partly_paid")
        .otherwise("unpaid")
    )
    monthly_order_count = F.sum("order_count").over(Window.partitionBy("order_month"))
    return (
        with_order_value(orders, lines)
        .join(payment_status, "order_number", "left")
        .groupBy(month_start("order_date").alias("order_month"), stage.alias("stage"))
        .agg(
            count("*").alias("order_count"), total_usd("usd_amount").alias("usd_amount")
        )
        .withColumn("order_share", col("order_count") / monthly_order_count)
    )


def lag_percentiles(
    orders: DataFrame,
    invoices: DataFrame,
    payments: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute monthly percentiles of order-to-invoice and invoice-to-payment lag.

    Percentiles are exact, using the nearest-rank method on a histogram of lag days.
    """
    lags = union_by_name(
        [
            _lags("order", orders, "invoice", invoices),
            _lags("invoice", invoices, "payment", payments),
        ]
    )
    month_window = Window.partitionBy("stage", "start_month")
    histogram = (
        lags.groupBy("stage", "start_month", "days")
        .count()
        .withColumn("reached", F.sum("count").over(month_window.orderBy("days")))
        .withColumn("size", F.sum("count").over(month_window))
    )

    def compute_percentile(percent: int) -> Column:
        meets_rank = col("reached") * 100 >= col("size") * percent
        return F.min(when(meets_rank, col("days"))).alias(f"p{percent}_days")

    return histogram.groupBy("stage", "start_month").agg(
        F.sum("count").alias("lag_count"),
        (F.sum(col("days") * col("count")) / F.sum("count")).alias("mean_days"),
        *map(compute_percentile, percentiles),
    )


def aging(
    orders: DataFrame,
    lines: DataFrame,
    invoices: DataFrame,
    payments: DataFrame,
    as_of: date,
) -> DataFrame:
    """Summarize orders with unpaid invoices on `as_of` by customer and aging bucket.

    Each order is bucketed by the age of its oldest unpaid invoice.
    """
    age, paid_on = col("age"), col("paid_on")
    unpaid = (
        with_first_payment(invoices.where(col("invoice_date") <= as_of), payments)
        .where(paid_on.isNull() | (paid_on > as_of))
        .groupBy("order_number")
        .agg(
            count("*").alias("invoices"),
            datediff(lit(as_of), F.min("invoice_date")).alias("age"),
        )
    )
    bucket = (
        when(age <= 30, "0-30")
        .when(age <= 60, "31-60")
        .when(age <= 90, "61-90")
        .otherwise("91+")
    )
    return (
        with_order_value(orders, lines)
        .join(unpaid, "order_number")
        .groupBy("customer_id", bucket.alias("age_bucket"))
        .agg(
            count("*").alias("order_count"),
            F.sum("invoices").alias("unpaid_invoices"),
            total_usd("usd_amount").alias("usd_amount"),
            F.max(age).alias("oldest_days"),
        )
    )


def daily_backlog(
    orders: DataFrame,
    lines: DataFrame,
    invoices: DataFrame,
    payments: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return the daily count and value of orders awaiting an invoice or a first payment.

    The backlog is a running sum of deltas: +1 when an order enters a stage and -1 when it leaves.
    The cost is therefore independent of how long orders stay open.
    """
    milestones = (
        with_first_payment(invoices, payments)
        .groupBy("order_number")
        .agg(
            F.min("invoice_date").alias("invoiced_on"),
            F.min("paid_on").alias("paid_on"),
        )
    )
    order_date = col("order_date")

    def build_delta(day: Column, invoice_delta: int, payment_delta: int) -> Column:
        effective_date = when(
            day.isNotNull(), greatest(day, order_date, lit(start_date))
        )
        return struct(
            effective_date.alias("snapshot_date"),
            lit(invoice_delta).alias("awaiting_invoice"),
            lit(payment_delta).alias("awaiting_payment"),
        )

    # An order paid before it is invoiced enters and leaves `awaiting_payment` on the same day.
    transitions = array(
        build_delta(order_date, 1, 0),
        build_delta(least("invoiced_on", "paid_on"), -1, 1),
        build_delta(col("paid_on"), 0, -1),
    )
    deltas = (
        with_order_value(orders.where(order_date <= end_date), lines)
        .join(milestones, "order_number", "left")
        .select("usd_amount", inline(transitions))
        .where(col("snapshot_date") <= end_date)
    )
    stages = ("awaiting_invoice", "awaiting_payment")
    daily_deltas = (
        union_by_name(
            [
                deltas,
                date_series(orders.sparkSession, start_date, end_date, "snapshot_date"),
            ]
        )
        .groupBy("snapshot_date")
        .agg(
            *[total(stage).alias(stage) for stage in stages],
            *[
                total(col(stage) * col("usd_amount")).alias(f"{stage}_usd")
                for stage in stages
            ],
        )
    )
    running_window = Window.orderBy("snapshot_date")
    return daily_deltas.select(
        "snapshot_date",
        *[F.sum(stage).over(running_window).alias(stage) for stage in stages],
        *[
            usd(F.sum(f"{stage}_usd").over(running_window)).alias(f"{stage}_usd")
            for stage in stages
        ],
    )


def running_balances(
    orders: DataFrame, lines: DataFrame, invoices: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return charges, settlements and the running balance per customer and activity date.

    An order is charged on its order date and settled once all of its invoices have a payment.
    """
    amount = col("usd_amount")
    is_settlement = col("step") == 1
    events = posexplode(array("order_date", "settled_on")).alias(
        "step", "activity_date"
    )
    running_window = Window.partitionBy("customer_id").orderBy("activity_date")
    balance = F.sum(col("charged_usd") - col("settled_usd")).over(running_window)
    return (
        with_order_value(orders.dropna(subset=["customer_id", "order_date"]), lines)
        .join(_settlements(invoices, payments), "order_number", "left")
        .select("customer_id", amount, events)
        .where(col("activity_date").isNotNull())
        .groupBy("customer_id", "activity_date")
        .agg(
            total_usd(when(~is_settlement, amount)).alias("charged_usd"),
            total_usd(when(is_settlement, amount)).alias("settled_usd"),
        )
        .withColumn("balance_usd", usd(balance))
    )


def sales_outstanding(
    orders: DataFrame,
    lines: DataFrame,
    invoices: DataFrame,
    payments: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Compute days sales outstanding (DSO) from month-end receivables and that month's invoicing.

    An order's value is receivable from its first invoice until each of its invoices has a payment.
    """
    first_month = start_date.replace(day=1)
    month = col("month_start")
    invoiced = col("invoiced_on")
    settled = col("settled_on")
    event_dates = array(invoiced, when(settled < invoiced, invoiced).otherwise(settled))
    is_invoice = col("step") == 0
    amount = col("usd_amount")
    events = (
        with_order_value(orders, lines)
        .join(
            _settlements(invoices, payments).where(invoiced.isNotNull()), "order_number"
        )
        .select(amount, posexplode(event_dates).alias("step", "date"))
    )
    monthly = (
        union_by_name(
            [events.dropna(), date_series(orders.sparkSession, first_month, end_date)]
        )
        .groupBy(month_start("date").alias("month_start"))
        .agg(
            total_usd(when(is_invoice, amount)).alias("invoiced_usd"),
            total_usd(when(is_invoice, amount).otherwise(-amount)).alias("change"),
        )
    )
    billed = col("invoiced_usd")
    receivable = usd(F.sum("change").over(Window.orderBy(month)))
    dso = (
        receivable.cast("double") / billed.cast("double") * dayofmonth(last_day(month))
    )
    return monthly.select(
        month,
        billed,
        receivable.alias("receivable_usd"),
        when(billed > 0, dso).alias("days_outstanding"),
    ).where(month.between(first_month, end_date))


def survival_curve(
    invoices: DataFrame, payments: DataFrame, observed_until: date
) -> DataFrame:
    """Compute the Kaplan-Meier share of unpaid invoices by invoice year and days since invoicing.

    Invoices not paid by `observed_until` are right-censored and count as at risk up to that date.
    """
    observed = with_first_payment(
        invoices.where(col("invoice_date") <= observed_until),
        payments.where(col("payment_date") <= observed_until),
    )
    end_date = coalesce("paid_on", lit(observed_until))
    duration = greatest(datediff(end_date, "invoice_date"), lit(0))
    counts = observed.groupBy(
        year("invoice_date").alias("invoice_year"), duration.alias("duration_days")
    ).agg(
        count_if("has_payment").alias("paid_count"),
        count_if(~col("has_payment")).alias("censored_count"),
    )
    year_window = Window.partitionBy("invoice_year")
    paid = col("paid_count")
    at_risk = F.sum(paid + col("censored_count")).over(
        year_window.orderBy(desc("duration_days"))
    )
    unpaid_share = product(1 - paid / col("at_risk")).over(
        year_window.orderBy("duration_days")
    )
    return counts.select(
        "invoice_year",
        "duration_days",
        at_risk.alias("at_risk"),
        "paid_count",
        "censored_count",
    ).withColumn("unpaid_share", unpaid_share)


def _settlements(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Return `invoiced_on` and `settled_on` for each invoiced order.

    `settled_on` is null until all of the order's invoices have a dated payment.
    """
    all_paid = bool_and(col("paid_on").isNotNull())
    return (
        with_first_payment(invoices, payments)
        .groupBy("order_number")
        .agg(
            F.min("invoice_date").alias("invoiced_on"),
            when(all_paid, F.max("paid_on")).alias("settled_on"),
        )
    )


def _lags(
    parent_type: str, parents: DataFrame, child_type: str, children: DataFrame
) -> DataFrame:
    key = f"{parent_type}_number"
    start_col = f"{parent_type}_date"
    end_col = f"{child_type}_date"
    joined = lookup_join(
        children.select(key, end_col), parents.select(key, start_col), key
    )
    return joined.where(col(start_col).isNotNull() & col(end_col).isNotNull()).select(
        lit(f"{parent_type}_to_{child_type}").alias("stage"),
        month_start(start_col).alias("start_month"),
        datediff(end_col, start_col).alias("days"),
    )
