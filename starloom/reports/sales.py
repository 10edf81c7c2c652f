"""Sales reports by product and period. Totals come from order lines to avoid double counting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    map_from_entries,
    month,
    quarter,
    struct,
    try_element_at,
    unix_date,
    when,
    year,
)

from starloom.functions.dates import days_of_year, is_weekend, month_start, year_start
from starloom.functions.measures import line_amount, zero_if_null, total, total_usd, usd
from starloom.operators.joins import lookup_join
from starloom.operators.selection import top_per_group
from starloom.operators.sequences import RunningSum, Sequences
from starloom.plans.fact import with_order_value
from starloom.reviews.current import current_reviews, valid_rating
from starloom.sources.scratch import materialize

# 52 weeks, so year-over-year comparisons fall on the same weekday.
_RETAIL_YEAR_DAYS = 364


def catalogue(products: DataFrame) -> DataFrame:
    """Select `product_id`, `name` and `category` for each product."""
    return products.select(col("id").alias("product_id"), "name", "category")


def join_lines_to_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner join lines to their orders, adding `customer_id` and `order_date`."""
    headers = orders.select("order_number", "customer_id", "order_date")
    return lookup_join(lines, headers, "order_number")


def purchases(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Join positive-quantity lines for known products to their orders, adding `category`."""
    purchase_lines = lookup_join(
        lines.where(col("quantity") > 0), catalogue(products), "product_id"
    )
    return join_lines_to_orders(orders, purchase_lines)


def sales_per_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return line count, distinct order count, quantity and amount for each product sold."""
    sales = lines.groupBy("product_id").agg(
        count("*").alias("line_count"),
        count_distinct("order_number").alias("order_count"),
        total("quantity").alias("total_quantity"),
        total_usd(line_amount()).alias("total_usd_amount"),
    )
    enriched = sales.join(catalogue(products), "product_id", "left")
    return enriched.select("product_id", "name", "category", *sales.columns[1:])


def calendar_rollup(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Roll up orders, distinct customers, sales and weekend sales by month, quarter, year and total."""
    order_date = col("order_date")
    amount = col("usd_amount")
    # Pre-aggregate by customer and month so the rollup does not expand each order into four rows.
    monthly = (
        with_order_value(orders.where(order_date.isNotNull()), lines)
        .groupBy(
            year(order_date).alias("year"),
            quarter(order_date).alias("quarter_of_year"),
            month(order_date).alias("month"),
            "customer_id",
        )
        .agg(
            count("*").alias("orders"),
            F.sum(amount).alias("amount"),
            F.sum(when(is_weekend(order_date), amount)).alias("weekend_amount"),
        )
    )
    grain = (
        when(col("month").isNotNull(), "month")
        .when(col("quarter_of_year").isNotNull(), "quarter")
        .when(col("year").isNotNull(), "year")
        .otherwise("total")
    )
    return (
        monthly.rollup("year", "quarter_of_year", "month")
        .agg(
            F.sum("orders").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
            total_usd("amount").alias("usd_amount"),
            total_usd("weekend_amount").alias("weekend_usd_amount"),
        )
        .select(grain.alias("grain"), "*")
    )


def daily_trend(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return daily sales per category with trailing 7-day, year-to-date and prior-year amounts.

    Missing dates are zero-filled for every year in which the category has order lines.
    """
    enriched = lookup_join(lines, catalogue(products), "product_id", "left")
    daily = (
        join_lines_to_orders(orders.where(col("order_date").isNotNull()), enriched)
        .groupBy("category", "order_date")
        .agg(F.sum(line_amount()).alias("amount"))
    )
    # Fill date gaps using a per-year lookup map, which is bounded at 366 entries.
    day = col("sales_date")
    series = (
        daily.groupBy("category", year_start("order_date").alias("year"))
        .agg(
            map_from_entries(collect_list(struct("order_date", "amount"))).alias(
                "amounts"
            )
        )
        .withColumn("sales_date", explode(days_of_year("year")))
        .select(
            "category", day, usd(try_element_at("amounts", day)).alias("usd_amount")
        )
    )
    category_window = Window.partitionBy("category").orderBy(unix_date(day))
    windows = {
        "trailing_7d_usd": category_window.rangeBetween(-6, 0),
        "year_to_date_usd": Window.partitionBy("category", year(day)).orderBy(day),
        "prior_year_usd": category_window.rangeBetween(
            -_RETAIL_YEAR_DAYS, -_RETAIL_YEAR_DAYS
        ),
    }
    return series.withColumns(
        {
            name: usd(F.sum("usd_amount").over(window))
            for name, window in windows.items()
        }
    )


def top_products(
    orders: DataFrame, lines: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` products by sales per category and month, breaking ties by lowest ID."""
    monthly = (
        join_lines_to_orders(orders.where(col("order_date").isNotNull()), lines)
        .groupBy(month_start("order_date").alias("order_month"), "product_id")
        .agg(total_usd(line_amount()).alias("usd_amount"))
        .join(catalogue(products), "product_id")
    )
    group_cols = ["order_month", "category"]
    order_by = [desc("usd_amount"), "product_id"]
    ranked = top_per_group(monthly, group_cols, order_by, top_n, "sales_rank")
    return ranked.select(*group_cols, "sales_rank", "product_id", "name", "usd_amount")


def abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive sales by descending amount and assign ABC classes.

    Class A is the smallest set of products covering `a_percent` of those sales. Class B extends
    the cumulative share to `b_percent`, and class C is the remainder.
    """
    amount = col("usd_amount")
    running_total = col("reached")
    sales = materialize(
        lines.dropna(subset=["product_id"])
        .groupBy("product_id")
        .agg(total_usd(line_amount()).alias("usd_amount"))
        .where(amount > 0)
    )
    keyed_sales = sales.withColumns({"list": lit("all products"), "shortfall": -amount})
    ranked = Sequences.of(keyed_sales, ["list"], ["shortfall", "product_id"]).annotate(
        sales_rank=RunningSum(lit(1)), reached=RunningSum(amount)
    )
    grand_total = sales.agg(F.sum(amount)).scalar()
    prior_total_x100 = (running_total - amount) * 100
    sales_class = (
        when(prior_total_x100 < grand_total * a_percent, "A")
        .when(prior_total_x100 < grand_total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.rows().select(
        "product_id",
        "sales_rank",
        amount,
        (running_total.cast("double") / grand_total.cast("double")).alias(
            "cumulative_share"
        ),
        sales_class.alias("sales_class"),
    )


def product_scorecard(
    products: DataFrame, lines: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Summarize sales, returns and review ratings for every product in the catalogue."""
    quantity = col("quantity").cast("long")
    sales = lines.groupBy("product_id").agg(
        F.sum(when(quantity > 0, quantity)).alias("sold"),
        F.sum(when(quantity < 0, -quantity)).alias("returned"),
        F.sum(line_amount()).alias("amount"),
    )
    ratings = (
        current_reviews(reviews, "product_id", "rating")
        .groupBy("product_id")
        .agg(count("*").alias("reviews"), avg(valid_rating()).alias("mean_rating"))
    )
    return (
        catalogue(products)
        .join(sales, "product_id", "left")
        .join(ratings, "product_id", "left")
        .select(
            "product_id",
            zero_if_null("sold").alias("units_sold"),
            zero_if_null("returned").alias("units_returned"),
            usd("amount").alias("net_usd_amount"),
            (zero_if_null("returned") / col("sold")).alias("return_rate"),
            zero_if_null("reviews").alias("review_count"),
            "mean_rating",
        )
    )
