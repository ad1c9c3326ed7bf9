"""Detect distribution drift between a batch and the baseline extract, even if all rows are valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    isnan,
    isnotnull,
    lit,
    log2,
    try_divide,
    when,
)

from orderloom.functions.parsing import parse_number
from orderloom.operators.joins import skew_aware_join
from orderloom.sources.scratch import checkpoint

DRIFT_CATEGORICAL_COLUMNS = (
    "order_status",
    "payment_type",
    "customer_state",
    "seller_state",
    "product_category_name",
    "review_score",
)
DRIFT_NUMERIC_COLUMNS = ("price", "freight_value")


def compute_batch_drift(baseline_df: DataFrame, increments_df: DataFrame) -> DataFrame:
    """Compare the distribution of each monitored column in each batch with the baseline.

    `drift` is the total variation distance: the fraction of batch rows that would have to change
    for the distributions to match. `unseen_rows` counts rows whose value is not in the baseline.
    Null counts as a value, and positive amounts are bucketed by power of two. Zero, negative,
    infinite, NaN and unparseable amounts each get their own bucket.
    """
    baseline_counts_df = _count_values(baseline_df).withColumnRenamed(
        "count", "usual_count"
    )
    batch_counts_df = checkpoint(_count_values(increments_df, "batch_id"))
    group_keys = ["batch_id", "column_name"]
    totals_df = batch_counts_df.groupBy(*group_keys).agg(
        F.sum("count").alias("row_count")
    )

    baseline_share = try_divide("usual_count", baseline_df.agg(count("*")).scalar())
    share_diff = col("count") / col("row_count") - coalesce(baseline_share, lit(0.0))
    return (
        skew_aware_join(
            batch_counts_df.join(baseline_counts_df, ["column_name", "value"], "left"),
            totals_df,
            group_keys,
        )
        .groupBy(*group_keys, "row_count")
        .agg(
            expr("sum(if(usual_count IS NULL, count, 0))").alias("unseen_rows"),
            F.sum(greatest(share_diff, lit(0.0))).alias("drift"),
        )
    )


def _count_values(df: DataFrame, *group_keys: str) -> DataFrame:
    def bucketize_amount(name: str) -> Column:
        amount = parse_number(col(name))
        return (
            when(amount.isNull(), when(isnotnull(name), "unreadable"))
            .when(isnan(amount), "NaN")
            .when(F.abs(amount) == float("inf"), "infinite")
            .when(amount < 0, "negative")
            .when(amount == 0, "zero")
            .otherwise(floor(log2(amount).try_cast("decimal(12,8)")).cast("string"))
        )

    value_exprs = {name: col(name) for name in DRIFT_CATEGORICAL_COLUMNS}
    value_exprs |= {name: bucketize_amount(name) for name in DRIFT_NUMERIC_COLUMNS}
    # Wrap each value in an array to make the join null-safe.
    array_exprs = [
        array(value.cast("string")).alias(name) for name, value in value_exprs.items()
    ]
    unpivoted_df = df.unpivot(group_keys, array_exprs, "column_name", "value")
    return unpivoted_df.groupBy(*group_keys, "column_name", "value").count()
