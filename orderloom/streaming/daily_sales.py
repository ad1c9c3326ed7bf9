"""Maintain daily revenue incrementally, deduplicating items and applying corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    collect_set,
    current_timestamp,
    expr,
    isnotnull,
    lit,
    struct,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.money import MONEY_TOTAL_TYPE, to_money, sum_money
from orderloom.operators.cleaning import CleaningRules, clean, drop_missing
from orderloom.plans.sales import ORDER_ITEMS
from orderloom.plans.stored_rules import resolve_and_save_rules
from orderloom.sources.scratch import staged
from orderloom.streaming.runner import start_foreach_batch, use_rocksdb_state_store
from orderloom.streaming.totals import RunningTotals


def open_daily_sales(spark: SparkSession, root: str) -> RunningTotals:
    """Open the daily sales table, which has one row per day with sales."""
    return RunningTotals(
        spark, root, f"sales_day date, item_count bigint, revenue {MONEY_TOTAL_TYPE}"
    )


def start_daily_sales(
    stream_df: DataFrame,
    root: str,
    every: str | None = None,
    rules: CleaningRules | None = None,
) -> StreamingQuery:
    """Start a query that maintains the daily sales table.

    Spark's state store tracks the versions of each item, and a micro-batch updates only the keys it
    contains. When a newer version arrives, the old contribution is retracted and the new one added.
    """

    def process_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
        # State is committed only if the micro-batch is consumed, so a replay must read it too.
        with staged(df) as changes_df:
            totals = open_daily_sales(df.sparkSession, root)
            totals.advance(
                micro_batch_id, lambda totals_df: _apply_changes(totals_df, changes_df)
            )

    spark = stream_df.sparkSession
    now = current_timestamp()
    sales_df = drop_missing(
        clean(stream_df, resolve_and_save_rules(spark, root, rules)), ORDER_ITEMS.key
    )
    # The latest version sorts first. `came` is the micro-batch timestamp and is stable on replay.
    sort_key = expr("struct(isnull(exported_at), -unix_micros(exported_at)) AS age")
    versions = collect_set(struct(sort_key, "order_date", "sales_price", "came")).alias(
        "versions"
    )
    items_df = sales_df.withColumn("came", now).groupBy(*ORDER_ITEMS.key).agg(versions)
    changes_df = items_df.select(
        array_min(F.filter("versions", lambda version: version.came != now)).alias(
            "previous"
        ),
        array_min("versions").alias("current"),
    )
    with use_rocksdb_state_store(spark):
        return start_foreach_batch(changes_df, process_micro_batch, root, every)


def _apply_changes(totals_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    def compute_deltas(version_col: str, sign: int) -> DataFrame:
        items_df = changes_df.filter(isnotnull(version_col)).select(f"{version_col}.*")
        return items_df.select(
            to_date("order_date"), lit(sign), to_money("sales_price") * sign
        )

    return (
        totals_df.union(compute_deltas("current", 1))
        .union(compute_deltas("previous", -1))
        .groupBy("sales_day")
        .agg(
            F.sum("item_count").alias("item_count"),
            sum_money("revenue").alias("revenue"),
        )
        .filter("item_count > 0")
    )
