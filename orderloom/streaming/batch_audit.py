"""Audit each incoming batch for rows dropped by cleaning and for late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.cleaning import (
    REJECT_REASON,
    CleaningRules,
    audit_counts,
    with_reject_reason,
)
from orderloom.operators.joins import skew_aware_join
from orderloom.plans.stored_rules import resolve_and_save_rules
from orderloom.sources.files import join_uri
from orderloom.streaming.runner import log_micro_batch, start_foreach_batch
from orderloom.streaming.totals import RunningTotals

_COUNT_COLUMNS = (
    "input_rows",
    "dropped_missing",
    "dropped_status",
    "output_rows",
    "late_rows",
)


def open_batch_audit(spark: SparkSession, root: str) -> RunningTotals:
    """Open the audit table, which has one row per source batch."""
    counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    return RunningTotals(
        spark, root, f"batch_id bigint, {counts_ddl}, newest_export timestamp"
    )


def start_batch_audit(
    stream_df: DataFrame,
    root: str,
    every: str | None = None,
    rules: CleaningRules | None = None,
) -> StreamingQuery:
    """Start a query that maintains the audit table; a source batch may span many micro-batches.

    A row is late if it was exported before the latest export of all batches with a lower ID. Counts
    are logged per batch and export time, and each micro-batch recomputes the audit from its lowest
    `batch_id` onward. This usually affects only the last batch, but out-of-order data also corrects
    the batches after it.
    """

    def process_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
        counts_df = df.groupBy("batch_id", "newest_export").agg(
            *audit_counts(col(REJECT_REASON))
        )
        new_counts_df, log_df = log_micro_batch(
            counts_df, join_uri(root, "exports"), micro_batch_id
        )
        (min_batch_id,) = new_counts_df.agg(F.min("batch_id")).first()
        is_affected = (
            lit(False) if min_batch_id is None else col("batch_id") >= min_batch_id
        )
        open_batch_audit(df.sparkSession, root).advance(
            micro_batch_id,
            lambda audit_df: _merge_batch_counts(
                audit_df.filter(~is_affected), log_df.filter(is_affected)
            ),
        )

    rules = resolve_and_save_rules(stream_df.sparkSession, root, rules)
    flagged_df = with_reject_reason(stream_df, rules).selectExpr(
        "batch_id", "exported_at AS newest_export", REJECT_REASON
    )
    return start_foreach_batch(flagged_df, process_micro_batch, root, every)


def _merge_batch_counts(
    unchanged_df: DataFrame, export_counts_df: DataFrame
) -> DataFrame:
    """Aggregate the logged counts per batch and union them with the unchanged audit rows."""
    latest_export = F.max("newest_export")
    # An unpartitioned window is safe here: it has one row per batch, regardless of batch size.
    preceding_batches = Window.orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    deadlines_df = (
        unchanged_df.unionByName(export_counts_df, allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(latest_export.alias("newest_export"))
        .select("batch_id", latest_export.over(preceding_batches).alias("deadline"))
    )
    return unchanged_df.union(
        skew_aware_join(export_counts_df, deadlines_df, "batch_id")
        .withColumn("late_rows", expr("if(newest_export < deadline, input_rows, 0)"))
        .groupBy("batch_id")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            latest_export.alias("newest_export"),
        )
    )
