"""Point-in-time reports over customer and product history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lead,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
    year,
)

from starloom.functions.dates import first_effective_date, start_of_day, month_start
from starloom.functions.measures import line_amount, zero_if_null, total_usd, usd
from starloom.history.dimension import CUSTOMER
from starloom.operators.as_of import join_as_known, join_as_of
from starloom.operators.history import has_key_and_timestamp
from starloom.operators.joins import keys_to_salt, lookup_join, skew_join
from starloom.operators.selection import latest_per_key
from starloom.plans.fact import with_order_value
from starloom.sources.scratch import materialize

_CHANGE_ORDER = ["changed_at", "change_id"]


def join_customer_version(orders: DataFrame, customer_changes: DataFrame) -> DataFrame:
    """Left join each order to the customer version valid at 00:00 on the order date."""
    versions = materialize(CUSTOMER.versions(customer_changes))
    order_headers = orders.select("order_number", "customer_id", "order_date")
    return join_as_of(order_headers, versions, "customer_id", "order_date")


def find_misattributed_orders(
    orders: DataFrame, customer_changes: DataFrame
) -> DataFrame:
    """Find orders whose segment or city, as known at entry time, was later corrected."""
    actual_versions = _build_daily_versions(
        customer_changes,
        "customer_id",
        true_segment="segment",
        true_city="city",
        true_entered_at="entered_at",
    )
    # An order can only be misattributed if the applicable change was entered after the order.
    candidates = materialize(
        join_as_of(orders, actual_versions, "customer_id", "order_date")
        .where(col("true_entered_at") > col("entered_at"))
        .drop("valid_from", "valid_to", "true_entered_at")
    )
    booked = join_as_known(
        candidates,
        customer_changes,
        "customer_id",
        "order_date",
        "entered_at",
        ["segment", "city"],
    )
    same_segment = col("segment").eqNullSafe(col("true_segment"))
    same_city = col("city").eqNullSafe(col("true_city"))
    return booked.where(~(same_segment & same_city)).select(
        "order_number",
        "customer_id",
        col("segment").alias("booked_segment"),
        col("city").alias("booked_city"),
        "true_segment",
        "true_city",
    )


def sales_by_segment(
    orders: DataFrame, lines: DataFrame, customer_changes: DataFrame
) -> DataFrame:
    """Aggregate yearly sales by the customer's segment on the order date and current segment."""
    versions = _build_daily_versions(
        customer_changes, "customer_id", segment_then="segment"
    )
    current_segments = versions.where(col("valid_to").isNull()).select(
        "customer_id", col("segment_then").alias("segment_now")
    )
    dated_orders = with_order_value(orders.where(col("order_date").isNotNull()), lines)
    orders_with_segment = join_as_of(
        dated_orders, versions, "customer_id", "order_date"
    )
    hot_keys = keys_to_salt(orders, current_segments, "customer_id")
    return (
        skew_join(
            orders_with_segment, current_segments, "customer_id", "left", hot=hot_keys
        )
        .groupBy(year("order_date").alias("order_year"), "segment_then", "segment_now")
        .agg(
            count("*").alias("order_count"), total_usd("usd_amount").alias("usd_amount")
        )
    )


def price_realization(
    orders: DataFrame, lines: DataFrame, product_changes: DataFrame
) -> DataFrame:
    """Compare charged amounts with list prices as of the order date, by product and month."""
    prices = _build_daily_versions(
        product_changes, "product_id", list_price="list_price"
    )
    sales = lookup_join(
        lines.dropna(subset=["product_id", "quantity", "usd_amount"]),
        orders.select("order_number", "order_date"),
        "order_number",
    )
    list_price = col("list_price")
    return (
        join_as_of(sales, prices, "product_id", "order_date")
        .where(list_price.isNotNull())
        .groupBy("product_id", month_start("order_date").alias("order_month"))
        .agg(
            count("*").alias("line_count"),
            count_if(col("usd_amount") < list_price).alias("discounted_lines"),
            total_usd(line_amount()).alias("charged_usd"),
            total_usd(col("quantity") * list_price).alias("list_usd"),
        )
        .withColumn("discount_usd", usd(col("list_usd") - col("charged_usd")))
    )


def segment_headcount(
    customer_changes: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count month-end customers, entries and exits per segment for each month in the period."""
    first_month = lit(first_day.replace(day=1))
    last_month = lit(last_day.replace(day=1))
    baseline_month = add_months(first_month, -1)
    month = col("month_start")
    period_changes = (
        customer_changes.where(has_key_and_timestamp("customer_id"))
        .withColumn("month_start", greatest(month_start("changed_at"), baseline_month))
        .where(month <= last_month)
        .select("customer_id", "month_start", "segment", *_CHANGE_ORDER)
    )
    transitions = _count_segment_transitions(
        latest_per_key(period_changes, ["customer_id", "month_start"], _CHANGE_ORDER)
    )

    # Each segment has at most one row per month, so its counts fit in a map used to fill gaps.
    counts_by_month = map_from_entries(
        collect_list(struct(month, struct("joined", "left")))
    )
    months = sequence(baseline_month, last_month, expr("INTERVAL 1 MONTH"))
    entries, exits = (
        zero_if_null(try_element_at("moves", month)[name])
        for name in ("joined", "left")
    )
    cumulative_window = Window.partitionBy("segment").orderBy(month)
    return (
        transitions.groupBy("segment")
        .agg(counts_by_month.alias("moves"))
        .withColumn("month_start", explode(months))
        .select(
            month,
            "segment",
            F.sum(entries - exits).over(cumulative_window).alias("customer_count"),
            entries.alias("joined_count"),
            exits.alias("left_count"),
        )
        .where((month >= first_month) & (col("customer_count") + col("left_count") > 0))
    )


def _count_segment_transitions(month_end_states: DataFrame) -> DataFrame:
    """Count monthly segment entries and exits, given each customer's last change per month."""
    current = struct("segment")
    previous = col("before")
    entry_event = struct("segment", lit(1).alias("joined"), lit(0).alias("left"))
    exit_event = struct(
        previous["segment"].alias("segment"),
        lit(0).alias("joined"),
        lit(1).alias("left"),
    )
    events = when(previous.isNull(), array(entry_event)).otherwise(
        array(entry_event, exit_event)
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month_start")
    return (
        month_end_states.withColumn("before", lag(current).over(customer_window))
        .where(~current.eqNullSafe(previous))
        .select("month_start", inline(events))
        .groupBy("segment", "month_start")
        .agg(F.sum("joined").alias("joined"), F.sum("left").alias("left"))
    )


def _build_daily_versions(changes: DataFrame, key: str, **columns: str) -> DataFrame:
    """Build daily-grain versions with the given columns from the change in effect at midnight.

    Only the last change of a day can be in effect at midnight. Deduplicating first limits the
    window to one row per entity per day, regardless of how often the entity changes.
    """
    valid_changes = changes.where(has_key_and_timestamp(key)).select(
        key,
        start_of_day(first_effective_date("changed_at")).alias("valid_from"),
        *_CHANGE_ORDER,
        *[col(source).alias(name) for name, source in columns.items()],
    )
    next_start = lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    versions = latest_per_key(valid_changes, [key, "valid_from"], _CHANGE_ORDER)
    return materialize(
        versions.select(key, "valid_from", next_start.alias("valid_to"), *columns)
    )
