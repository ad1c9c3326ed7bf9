"""Find runs of consecutive equal values in each key's history (gaps and islands).

A window partitioned only by key would sort a skewed key's entire history in one task. Instead, one
window is partitioned by key and day, and a second runs over each key's daily summaries, whose
number is bounded by the date range.

If a key has several values at one timestamp, the minimum is used. Rows with nulls are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from orderloom.operators.cleaning import drop_missing
from orderloom.sources.scratch import checkpoint


def find_value_runs(df: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Return one row per run: `key`, one-based `run_no`, `value`, `run_start` and `next_start`."""
    window = Window.partitionBy(key, "day").orderBy(time)
    run_starts = checkpoint(
        _flag_value_changes(df, key, time, value)
        .filter("differs")
        .withColumns(
            {"place": row_number().over(window), "next": lead(time).over(window)}
        )
    )

    daily = Window.partitionBy(key).rowsBetween(Window.unboundedPreceding, -1)
    daily = _summarize_daily_runs(run_starts, key, time, value).select(
        key,
        "day",
        "carried_over",
        coalesce(F.sum("new_runs").over(daily.orderBy("day")), lit(0)).alias(
            "earlier_runs"
        ),
        F.min("first_start").over(daily.orderBy(desc("day"))).alias("later_start"),
    )
    daily_run_no = col("place") - col("carried_over").cast("int")
    return (
        run_starts.join(daily, [key, "day"])
        .filter(daily_run_no > 0)
        .select(
            key,
            (col("earlier_runs") + daily_run_no).alias("run_no"),
            value,
            col(time).alias("run_start"),
            coalesce("next", "later_start").alias("next_start"),
        )
    )


def summarize_runs(df: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Return each key's `first` and `last` (time, value) structs, `time_count` and `run_count`."""
    daily = _summarize_daily_runs(
        _flag_value_changes(df, key, time, value), key, time, value
    )
    return daily.groupBy(key).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("time_count").alias("time_count"),
        F.sum("new_runs").alias("run_count"),
    )


def _flag_value_changes(df: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Deduplicate by key and time, then flag changes from the previous value on the same day."""
    prev_value = lag(value).over(Window.partitionBy(key, "day").orderBy(time))
    has_changed = ~prev_value.eqNullSafe(col(value))
    return (
        drop_missing(df, [key, time, value])
        .groupBy(key, time)
        .agg(F.min(value).alias(value))
        .withColumn("day", to_date(time))
        .withColumns({"opens_day": prev_value.isNull(), "differs": has_changed})
    )


def _summarize_daily_runs(
    events: DataFrame, key: str, time: str, value: str
) -> DataFrame:
    """Summarize new runs per key and day, and flag days that continue an earlier run."""
    event = struct(time, value)
    daily = events.groupBy(key, "day").agg(
        F.min(event).alias("first"),
        F.max(event).alias("last"),
        count("*").alias("time_count"),
        count_if("differs").alias("stretches"),
        F.min(when(col("differs") & ~col("opens_day"), col(time))).alias(
            "first_change"
        ),
    )
    prev_value = lag(col("last")[value]).over(Window.partitionBy(key).orderBy("day"))
    carried_over = col("carried_over")
    first_event = col("first")
    return daily.withColumn(
        "carried_over", prev_value.eqNullSafe(first_event[value])
    ).withColumns(
        {
            "new_runs": col("stretches") - carried_over.cast("int"),
            "first_start": when(carried_over, col("first_change")).otherwise(
                first_event[time]
            ),
        }
    )
