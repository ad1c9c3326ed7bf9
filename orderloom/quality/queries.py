"""Data profiling, audit and repair queries over the raw extract in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull

from orderloom.operators.cleaning import REJECT_REASON, with_reject_reason
from orderloom.plans.sales import (
    SALES_RULES,
    SALES_TABLES,
    SplitTables,
    load_cleaned,
    load_tables,
    load_tables_once,
    restore_source_column_names,
)
from orderloom.quality import audits, drift, places, profiling, recovery
from orderloom.quality.reconciliation import reconcile_stored
from orderloom.quality.table_cleaning import run_table_cleaning
from orderloom.reports.items import load_sold_items
from orderloom.sources.datasets import sales_increments, sales_wide, zip_points
from orderloom.sources.formats import store
from orderloom.sources.scratch import make_scratch_uri, spilled
from orderloom.sources.table_set import write_table_set


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality and top-value frequency for every raw column."""
    return profiling.profile_columns(sales_wide(spark, data_dir))


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the timestamp and amount formats that are cast to null during cleaning."""
    return profiling.summarize_cast_failures(sales_wide(spark, data_dir), SALES_RULES)


def heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sellers, products, customers, orders and zip prefixes in about 1% or more of rows."""
    columns = [*audits.ENTITY_ID_COLUMNS.values(), "customer_zip_code_prefix"]
    return profiling.find_heavy_hitters(sales_wide(spark, data_dir), columns)


def approx_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sizes of the eight tables without deduplicating."""
    cleaned_df = restore_source_column_names(load_cleaned(spark, data_dir))
    return profiling.estimate_table_sizes(cleaned_df, SALES_TABLES)


def sample_orders(
    spark: SparkSession, data_dir: str, output_uri: str | None = None
) -> DataFrame:
    """Write all raw rows for a deterministic 10% sample of orders and count the rows per order."""
    sample_df = profiling.sample_by_key(sales_wide(spark, data_dir), "order_id", 0.1)
    stored_df = store(sample_df, output_uri or make_scratch_uri(spark, "sample"))
    return stored_df.groupBy("order_id").agg(count("*").alias("row_count"))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in status, location, category and amount for each incremental batch."""
    return drift.compute_batch_drift(
        sales_wide(spark, data_dir), sales_increments(spark, data_dir)
    )


def recover_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair formatting in rejected rows and return the repaired rows that pass cleaning."""
    raw_df = with_reject_reason(sales_wide(spark, data_dir), SALES_RULES)
    output_columns = (
        "order_id",
        "order_item_id",
        "customer_id",
        "order_date",
        "sales_price",
        "status",
    )
    rejected_df = raw_df.filter(isnotnull(REJECT_REASON))
    return recovery.recover_rows(rejected_df).select(*output_columns, REJECT_REASON)


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with conflicting rows, where deduplication loses information."""
    cleaned_df = spilled(restore_source_column_names(load_cleaned(spark, data_dir)))
    return audits.key_conflicts(cleaned_df, SALES_TABLES)


def order_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the wide rows per order and measure how much the fan-out inflates its totals."""
    return audits.audit_order_fanout(load_cleaned(spark, data_dir))


def missing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows whose implied foreign key is null or orphaned, for each pair of tables."""
    last_required_columns = {table.name: table.key[-1] for table in SALES_TABLES} | {
        "customers": "customer_zip_code_prefix",
        "order_items": "seller_id",
        "order_reviews": "order_id",
    }
    return audits.missing_links(
        load_tables_once(spark, data_dir, **last_required_columns)
    )


def entities_lost_in_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the extract's orders, customers, sellers and products that are dropped by cleaning."""
    return audits.find_dropped_entities(sales_wide(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's total with the amount paid."""
    return audits.reconcile_payments(load_tables(spark, data_dir))


def order_outcomes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders by month and status, including canceled and unavailable orders."""
    return audits.order_outcomes(sales_wide(spark, data_dir))


def clean_customer_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize customer city names to one spelling per zip prefix."""
    return places.standardize_cities(load_tables(spark, data_dir)["customers"])


def clean_table_set(
    spark: SparkSession, data_dir: str, output_uri: str | None = None
) -> DataFrame:
    """Write the eight tables, clean them into a second table set, and count changes per table."""
    source_root = make_scratch_uri(spark, "tables")
    write_table_set(
        spark, SplitTables(load_cleaned(spark, data_dir), SALES_TABLES), source_root
    )
    return run_table_cleaning(
        spark, source_root, output_uri or make_scratch_uri(spark, "clean-tables")
    ).report


def reconcile_tables_to_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine tables and list the orders that cannot be rebuilt exactly from them."""
    write_table_set(
        spark, load_tables(spark, data_dir), root := make_scratch_uri(spark, "tables")
    )
    return reconcile_stored(spark, sales_wide(spark, data_dir), root)


def geolocation_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one outlier-resistant coordinate pair for each zip prefix in use."""
    return places.geocode_zip_prefixes(
        load_cleaned(spark, data_dir), zip_points(spark, data_dir)
    )
