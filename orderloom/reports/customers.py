"""Customer reports over sold orders: RFM scores, cohort retention and active customers by state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    month,
    to_date,
    when,
    xxhash64,
    year,
)

from orderloom.functions.dates import date_literal, month_start, calendar_months_between
from orderloom.functions.money import sum_money
from orderloom.operators.cleaning import drop_missing
from orderloom.operators.ranking import rank_distinct_values
from orderloom.sources.scratch import checkpoint

CUSTOMER_KEY = "customer_unique_id"

# 2**14 registers give a standard error below 1% in at most 8 KiB.
_SKETCH_BITS = 14


def customer_activity(orders: DataFrame) -> DataFrame:
    """Return each customer's recency, order count and revenue.

    `recency_days` is measured relative to the latest sale in the dataset.
    """
    customers = checkpoint(
        orders.groupBy(CUSTOMER_KEY).agg(
            to_date(F.max("order_date")).alias("last_day"),
            count("*").alias("order_count"),
            sum_money("price").alias("revenue"),
        )
    )
    (latest_sale_date,) = customers.agg(F.max("last_day")).first()
    recency = datediff(date_literal(latest_sale_date), "last_day").alias("recency_days")
    return drop_missing(customers, [CUSTOMER_KEY]).select(
        CUSTOMER_KEY, recency, "order_count", "revenue"
    )


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to 5 by percentile rank.

    A score depends on the fraction of customers ranked strictly lower. It never decreases as the
    metric improves, so each score is defined by its minimum value. These thresholds (at most 15)
    are computed exactly and then applied without a join.
    """
    customers = customer_activity(orders)
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "money_score": col("revenue"),
    }
    metric_values = customers.withColumns(metrics).unpivot(
        [], list(metrics), "measure", "merit"
    )
    thresholds = (
        rank_distinct_values(metric_values, ["measure"], "merit")
        .groupBy("measure", expr("1 + 5 * below div total").alias("score"))
        .agg(F.min("merit").alias("least"))
        .collect()
    )

    def compute_score(metric: str) -> Column:
        candidate_scores = [
            when(metrics[metric] >= threshold.least, threshold.score)
            for threshold in thresholds
            if threshold.measure == metric
        ]
        return array_max(array(lit(1), *candidate_scores))

    return customers.withColumns({metric: compute_score(metric) for metric in metrics})


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    active_months = (
        drop_missing(orders, [CUSTOMER_KEY])
        .groupBy(CUSTOMER_KEY, month_start("order_date").alias("month"))
        .agg(F.sum("price").alias("spent"))
    )
    cohorts = (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(CUSTOMER_KEY))
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(count("*").alias("active_customers"), sum_money("spent").alias("revenue"))
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def active_customers(orders: DataFrame) -> DataFrame:
    """Estimate each state's distinct customers per month and over the trailing twelve months.

    Orders are scanned once to build a HyperLogLog sketch per state and month. The trailing-year
    estimate comes from the union of the monthly sketches.
    """
    monthly_sketches = (
        drop_missing(orders, [CUSTOMER_KEY])
        .groupBy("customer_state", month_start("order_date").alias("sales_month"))
        .agg(
            F.sum("item_count").alias("item_count"),
            # Hash the ID first because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64(CUSTOMER_KEY), _SKETCH_BITS).alias("buyers"),
        )
    )
    month_index = year("sales_month") * 12 + month("sales_month")
    trailing_year_window = (
        Window.partitionBy("customer_state").orderBy(month_index).rangeBetween(-11, 0)
    )
    return monthly_sketches.select(
        "customer_state",
        "sales_month",
        "item_count",
        hll_sketch_estimate("buyers").alias("month_customers"),
        hll_sketch_estimate(hll_union_agg("buyers").over(trailing_year_window)).alias(
            "year_customers"
        ),
    )
