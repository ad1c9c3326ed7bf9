"""Exact ranks and quantiles for groups of any size.

Spark's `percentile` holds all of a group's values in one task's memory, and a window over the group
sorts them in one task. This module splits each group into narrow value buckets instead. One window
runs within each bucket, and another over the much smaller set of bucket totals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    isnotnull,
    log1p,
    signum,
    when,
)

from orderloom.sources.scratch import checkpoint

# Each bucket has a relative width of 0.024%, so values up to a trillion fit into 114,000 buckets.
_BUCKETS_PER_LOG_UNIT = 4096


def log_bucket(value: Column) -> Column:
    """Map a finite value to an order-preserving, log-scale bucket index."""
    number = value.cast("double")
    return floor(signum(number) * log1p(F.abs(number)) * _BUCKETS_PER_LOG_UNIT)


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Add `below`, the cumulative weight of a group's preceding rows, and `total`, the group sum.

    Rows are ordered by `bucket` and then by `order_by`. The grouping columns must not be null.
    `df` is scanned twice, so it should be materialized.
    """
    bucketed = df.withColumns({"_band": bucket, "_weight": weight})
    frame = (Window.unboundedPreceding, Window.currentRow)
    group_window = Window.partitionBy(*group_by).orderBy("_band").rowsBetween(*frame)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_window = (
        Window.partitionBy(*group_by, "_band").orderBy(*order_by).rowsBetween(*frame)
    )
    weight_sum = F.sum("_weight")
    row_weight = col("_weight")

    bucket_totals = bucketed.groupBy(*group_by, "_band").agg(
        weight_sum.alias("_weight")
    )
    offsets = bucket_totals.select(
        *group_by,
        "_band",
        (weight_sum.over(group_window) - row_weight).alias("_offset"),
        weight_sum.over(total_window).alias("total"),
    )
    return (
        bucketed.join(offsets, [*group_by, "_band"])
        .withColumn(
            "below", col("_offset") + weight_sum.over(bucket_window) - row_weight
        )
        .select(*df.columns, "below", "total")
    )


def rank_distinct_values(
    df: DataFrame, group_by: Sequence[str], value: str
) -> DataFrame:
    """Rank each group's distinct non-null values in ascending order.

    `ties` counts the rows with that value, `below` those with a smaller value, and `total` all
    non-null rows in the group.
    """
    counts = (
        df.filter(isnotnull(value))
        .groupBy(*group_by, value)
        .agg(count("*").alias("ties"))
    )
    return with_running_total(
        checkpoint(counts), group_by, log_bucket(col(value)), [value], col("ties")
    )


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's `value_count` and one quantile column per entry in `probabilities`.

    Quantile p of n values is linearly interpolated at zero-based position p(n - 1).
    """

    def interpolate_quantile(p: float) -> Column:
        position = (col("total") - 1) * p
        lower, upper = floor(position), ceil(position)
        fraction = F.max(position - lower)
        return (1 - fraction) * _value_at(value, lower) + fraction * _value_at(
            value, upper
        )

    return (
        rank_distinct_values(df, group_by, value)
        .groupBy(*group_by)
        .agg(
            F.max("total").alias("value_count"),
            *(interpolate_quantile(p).alias(name) for name, p in probabilities.items()),
        )
    )


def lower_medians(
    df: DataFrame, group_by: Sequence[str], value: str, alias: str
) -> DataFrame:
    """Return each group's lower median, preserving the data type of the value column."""
    median = _value_at(value, floor((col("total") - 1) / 2))
    return (
        rank_distinct_values(df, group_by, value)
        .groupBy(*group_by)
        .agg(median.alias(alias))
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first `n` rows of each group, with a one-based row number in `rank_col`.

    Spark applies a limit of up to 1,000 in every task before the shuffle, so a large group shuffles
    only `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def _value_at(value: str, position: Column) -> Column:
    """Select the value at a zero-based position from a group's `rank_distinct_values` output."""
    offset = position - col("below")
    return F.max(when((offset >= 0) & (offset < col("ties")), col(value)))
