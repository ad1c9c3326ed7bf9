"""Track each order's status from a stream with duplicate and out-of-order rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.dates import month_start
from orderloom.incremental.live_table import PERIOD_COLUMN, LiveTable
from orderloom.operators.cleaning import drop_missing
from orderloom.operators.joins import skew_aware_join
from orderloom.operators.runs import summarize_runs
from orderloom.sources.files import Location, join_uri
from orderloom.sources.formats import read_or_empty, write_table
from orderloom.sources.scratch import staged
from orderloom.streaming.runner import is_compaction_due, start_foreach_batch

_LOG_SCHEMA = (
    "order_id string, exported_at timestamp, order_status string, piece_no bigint"
)
_EXPORT_COLUMNS = ("order_id", "exported_at", "order_status")
_STATUS_COLUMNS = {
    "order_id": "string",
    "first_status": "string",
    "current_status": "string",
    "first_seen": "timestamp",
    "last_seen": "timestamp",
    "export_count": "bigint",
    "status_changes": "bigint",
    "piece_no": "bigint",
}


def read_order_status(spark: SparkSession, root: str) -> DataFrame:
    """Return each order's first and current status, export count and number of status changes."""
    recent_df = _read_recent_orders(spark, root)
    unchanged_df = (
        _open_status_table(spark, root).read().join(recent_df, "order_id", "left_anti")
    )
    return unchanged_df.drop("piece_no").unionByName(
        _summarize_status_history(spark, root, recent_df)
    )


def start_order_status(
    stream_df: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the data returned by `read_order_status`.

    A late export can fall between any two existing ones, so each micro-batch only appends its
    deduplicated exports to a log. Periodic compaction summarizes the history of recently updated
    orders and upserts it into the status table. Until then, they are summarized at read time.
    """

    def process_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
        spark = df.sparkSession
        write_table(
            df.distinct(), join_uri(root, "exports", f"piece_no={micro_batch_id}")
        )
        if is_compaction_due(micro_batch_id):
            metadata_cols = {
                "piece_no": lit(micro_batch_id),
                PERIOD_COLUMN: month_start("first_seen"),
            }
            with staged(
                _summarize_status_history(spark, root, _read_recent_orders(spark, root))
            ) as summary_df:
                _open_status_table(spark, root).merge(
                    summary_df.withColumns(metadata_cols)
                )
            _last_summarized_marker(spark, root).write_text(str(micro_batch_id))

    exports_df = drop_missing(stream_df, _EXPORT_COLUMNS).select(*_EXPORT_COLUMNS)
    return start_foreach_batch(exports_df, process_micro_batch, root, every)


def _open_status_table(spark: SparkSession, root: str) -> LiveTable:
    return LiveTable(
        spark, join_uri(root, "status"), _STATUS_COLUMNS, ("order_id",), "piece_no"
    )


def _last_summarized_marker(spark: SparkSession, root: str) -> Location:
    return Location(spark, join_uri(root, "_summarized"))


def _read_recent_orders(spark: SparkSession, root: str) -> DataFrame:
    is_recent = col("piece_no") > int(
        _last_summarized_marker(spark, root).read_text() or -1
    )
    log_df = read_or_empty(spark, join_uri(root, "exports"), _LOG_SCHEMA)
    return log_df.filter(is_recent).select("order_id").distinct()


def _summarize_status_history(
    spark: SparkSession, root: str, orders_df: DataFrame
) -> DataFrame:
    log_df = read_or_empty(spark, join_uri(root, "exports"), _LOG_SCHEMA)
    return summarize_runs(
        skew_aware_join(log_df, orders_df, "order_id", "left_semi"), *_EXPORT_COLUMNS
    ).selectExpr(
        "order_id",
        "first.order_status AS first_status",
        "last.order_status AS current_status",
        "first.exported_at AS first_seen",
        "last.exported_at AS last_seen",
        "time_count AS export_count",
        "run_count - 1 AS status_changes",
    )
