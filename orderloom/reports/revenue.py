"""Revenue reports by period, state, category and payment type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    when,
    year,
)

from orderloom.functions.dates import month_start
from orderloom.functions.money import MONEY_TOTAL_TYPE, to_money, sum_money, safe_divide
from orderloom.functions.text import fill_unknown
from orderloom.operators.joins import skew_aware_join
from orderloom.plans.sales import Tables
from orderloom.reports.series import SalesSeries, fill_gaps
from orderloom.sources.scratch import checkpoint

ALL = "all"


def monthly_metrics(orders: DataFrame) -> DataFrame:
    """Report monthly sold orders, customers, revenue and growth, including months with no sales."""
    month_column = "sales_month"
    totals = checkpoint(
        orders.groupBy(month_start("order_date").alias(month_column)).agg(
            count("*").alias("order_count"),
            count_distinct("customer_unique_id").alias("customer_count"),
            F.sum("item_count").alias("item_count"),
            sum_money("price").alias("revenue"),
            sum_money("freight").alias("freight_total"),
        )
    )
    lagged_revenue = totals.select(
        add_months(month_column, 1).alias(month_column),
        col("revenue").alias("previous"),
    )
    return (
        fill_gaps(
            totals, [], month_column, "month", F.min(month_column), F.max(month_column)
        )
        .join(lagged_revenue, month_column, "left")
        .select(
            *totals.columns,
            safe_divide("revenue", "order_count").alias("avg_order_value"),
            safe_divide(col("revenue") - col("previous"), "previous").alias(
                "revenue_growth"
            ),
        )
    )


def daily_trend(items: DataFrame) -> DataFrame:
    """Report gap-filled daily revenue by category, with moving averages and year-to-date totals."""
    daily_window = Window.partitionBy("category").orderBy("sales_day")
    ytd_window = Window.partitionBy("category", year("sales_day")).orderBy("sales_day")

    def moving_average(days: int) -> Column:
        trailing_window = daily_window.rowsBetween(1 - days, Window.currentRow)
        return safe_divide(
            F.sum("revenue").over(trailing_window), count("*").over(trailing_window)
        )

    return (
        SalesSeries.of(items, "category", "day")
        .gapless()
        .select(
            "*",
            moving_average(7).alias("avg_7_days"),
            moving_average(28).alias("avg_28_days"),
            F.sum("revenue")
            .over(ytd_window)
            .cast(MONEY_TOTAL_TYPE)
            .alias("year_to_date"),
        )
    )


def by_state_and_category(items: DataFrame) -> DataFrame:
    """Report sales by customer state and category, with subtotals for each and a grand total.

    A cube with two distinct counts would expand every item into twelve rows. Since each order has
    one customer and each customer one state, pre-aggregating by customer makes the counts additive.
    """

    def explode_with_subtotal(dimension: str) -> Column:
        return explode(array(dimension, lit(None)))

    customer_totals = (
        items.withColumn("category", explode_with_subtotal("category"))
        .groupBy("customer_state", "category", "customer_unique_id")
        .agg(
            count("*").alias("items"),
            count_distinct("order_id").alias("orders"),
            F.sum("price").alias("price"),
            F.sum("freight").alias("freight"),
        )
    )
    has_state = isnotnull("customer_state")
    has_category = isnotnull("category")
    grain = (
        when(has_state & has_category, "state_category")
        .when(has_state, "state")
        .when(has_category, "category")
        .otherwise("total")
    )
    return (
        customer_totals.withColumn(
            "customer_state", explode_with_subtotal("customer_state")
        )
        .groupBy(grain.alias("grain"), "customer_state", "category")
        .agg(
            F.sum("items").alias("item_count"),
            F.sum("orders").alias("order_count"),
            count("customer_unique_id").alias("customer_count"),
            sum_money("price").alias("revenue"),
            sum_money("freight").alias("freight_total"),
        )
        .fillna(ALL)
    )


def payment_mix(tables: Tables) -> DataFrame:
    """Report monthly payments by type, with share of amount paid and average installments."""
    totals_by_type = (
        skew_aware_join(tables["order_payments"], tables["orders"], "order_id")
        .groupBy(
            month_start("order_purchase_timestamp").alias("sales_month"),
            fill_unknown("payment_type").alias("payment_type"),
        )
        .agg(
            count("*").alias("payment_count"),
            count_distinct("order_id").alias("order_count"),
            sum_money(to_money("payment_value")).alias("amount_paid"),
            avg("payment_installments").alias("avg_installments"),
        )
    )
    monthly_total = F.sum("amount_paid").over(Window.partitionBy("sales_month"))
    return totals_by_type.select(
        "sales_month",
        "payment_type",
        "payment_count",
        "order_count",
        "amount_paid",
        safe_divide("amount_paid", monthly_total).alias("amount_share"),
        "avg_installments",
    )
