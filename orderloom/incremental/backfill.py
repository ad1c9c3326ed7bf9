"""Backfill late and corrected orders into the month-partitioned cleaned table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from orderloom.operators.cleaning import CleaningRules, clean
from orderloom.operators.joins import broadcast_if_small, skew_aware_join
from orderloom.plans.cleaned_store import SALES_MONTH, with_sales_month
from orderloom.plans.sales import SALES_RULES
from orderloom.plans.stored_rules import resolve_rules
from orderloom.sources.partitioned import PartitionedTable
from orderloom.sources.scratch import checkpoint


def clean_latest_exports(
    increments: DataFrame, rules: CleaningRules = SALES_RULES
) -> DataFrame:
    """Return the cleaned rows of each order's latest export, excluding canceled orders."""
    latest = increments.groupBy("order_id").agg(
        F.max("exported_at").alias("exported_at")
    )
    return skew_aware_join(
        clean(increments, rules), latest, latest.columns, "left_semi"
    )


def backfill(
    table: PartitionedTable, increments: DataFrame, rules: CleaningRules | None = None
) -> DataFrame:
    """Replace the stored rows of each order in `increments` with its latest export.

    Canceled orders are deleted, and an order can move to another month. Affected partitions are
    identified by scanning only `order_id`, and only those are read in full and rewritten. Returns
    row counts per month before and after the backfill. The increments are cleaned with the rules
    that built the table; conflicting `rules` are rejected.
    """
    rules = resolve_rules(table.spark, table.uri, rules)
    table.finish_pending()
    stored = table.read()
    incoming_ids = broadcast_if_small(increments.select("order_id").distinct())
    added = with_sales_month(clean_latest_exports(increments, rules)).select(
        stored.columns
    )
    changes = checkpoint(_count_changes(stored, incoming_ids, added))

    is_rewritten = expr("rows_removed + rows_added > 0")
    expected_count = expr("rows_before - rows_removed + rows_added")
    affected_months = dict(
        changes.filter(is_rewritten).select(SALES_MONTH, expected_count).collect()
    )
    retained = skew_aware_join(
        stored.filter(table.in_periods(affected_months)),
        incoming_ids,
        "order_id",
        "left_anti",
    )
    empty_months = [
        month for month, row_count in affected_months.items() if row_count == 0
    ]
    table.replace_periods(added.unionByName(retained), empty_months)

    after = table.read().groupBy(SALES_MONTH).agg(count("*").alias("rows_after"))
    return (
        changes.join(after, SALES_MONTH, "left")
        .fillna(0)
        .withColumn("rewritten", is_rewritten)
    )


def _count_changes(
    stored: DataFrame, incoming_ids: DataFrame, added: DataFrame
) -> DataFrame:
    """Count stored, removed and added rows per month, pre-aggregating by order for the join."""
    stored_counts = (
        stored.groupBy(SALES_MONTH, "order_id")
        .count()
        .join(incoming_ids.withColumn("removed", lit(True)), "order_id", "left")
        .groupBy(SALES_MONTH)
        .agg(
            F.sum("count").alias("rows_before"),
            expr("sum(if(removed, count, 0))").alias("rows_removed"),
        )
    )
    added_counts = added.groupBy(SALES_MONTH).agg(count("*").alias("rows_added"))
    return stored_counts.join(added_counts, SALES_MONTH, "full").fillna(0)
