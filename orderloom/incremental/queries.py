"""Queries that load a data directory's full extract, then apply its increments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.incremental.addresses import build_address_history
from orderloom.incremental.backfill import backfill
from orderloom.incremental.merges import LiveOrders, LiveTableSet, merge_and_report
from orderloom.incremental.refresh import refresh
from orderloom.plans.cleaned_store import write_cleaned
from orderloom.plans.sales import (
    LINKED_TABLES,
    ORDER_ITEMS,
    load_cleaned,
    load_cleaned_increments,
)
from orderloom.sources import datasets
from orderloom.sources.files import join_uri
from orderloom.sources.scratch import make_scratch_uri


def upsert_orders(
    spark: SparkSession, data_dir: str, output_uri: str | None = None
) -> DataFrame:
    """Upsert new and changed orders, soft-delete canceled ones, and return the resulting table."""
    orders = LiveOrders(spark, output_uri or make_scratch_uri(spark, "live-orders"))
    orders.reset(datasets.sales_wide(spark, data_dir))
    orders.merge(datasets.sales_increments(spark, data_dir))
    return orders.read()


def upsert_order_items(
    spark: SparkSession, data_dir: str, output_uri: str | None = None
) -> DataFrame:
    """Upsert new and corrected order items and return the resulting table."""
    tables = LiveTableSet(
        spark, output_uri or make_scratch_uri(spark, "live-tables"), [ORDER_ITEMS]
    )
    tables.reset(load_cleaned(spark, data_dir))
    tables.merge(load_cleaned_increments(spark, data_dir))
    return tables.read()[ORDER_ITEMS.name]


def merge_table_set(
    spark: SparkSession, data_dir: str, output_uri: str | None = None
) -> DataFrame:
    """Merge the increments and report insert and update counts for each of the eight tables."""
    tables = LiveTableSet(spark, output_uri or make_scratch_uri(spark, "live-tables"))
    tables.reset(load_cleaned(spark, data_dir))
    return merge_and_report(tables, load_cleaned_increments(spark, data_dir))


def refresh_metrics_and_forecast(
    spark: SparkSession, data_dir: str, output_uri: str | None = None
) -> DataFrame:
    """Merge the increments and return the refreshed monthly metrics and next month's forecast."""
    root = output_uri or make_scratch_uri(spark, "current-sales")
    tables = LiveTableSet(spark, join_uri(root, "tables"), LINKED_TABLES)
    tables.reset(load_cleaned(spark, data_dir))
    return refresh(tables, datasets.sales_increments(spark, data_dir), root).by_month()


def backfill_cleaned_months(
    spark: SparkSession, data_dir: str, output_uri: str | None = None
) -> DataFrame:
    """Backfill the cleaned table and report removed and added row counts per month."""
    uri = output_uri or make_scratch_uri(spark, "cleaned-by-month")
    table = write_cleaned(load_cleaned(spark, data_dir), uri)
    return backfill(table, datasets.sales_increments(spark, data_dir))


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer zip prefixes with validity periods, from the extract and its increments."""
    increments = load_cleaned_increments(spark, data_dir)
    return build_address_history(
        load_cleaned(spark, data_dir).unionByName(increments, True)
    )
