"""Queries that run the sales ETL job and build its tables from a data directory.

Queries that write output accept an `output_uri`, which defaults to a new directory under the
cluster's shared scratch directory.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.cleaning import REJECT_REASON, audit_cleaning, clean
from orderloom.operators.tables import TableDefinition, count_table_rows
from orderloom.plans import etl
from orderloom.plans.cleaned_store import describe_months, write_cleaned
from orderloom.plans.landing import load_records
from orderloom.plans.sales import (
    LINKED_TABLES,
    ORDER_REVIEWS,
    SALES_RULES,
    SALES_TABLES,
    SplitTables,
    load_cleaned,
    load_tables,
    load_tables_once,
)
from orderloom.sources import datasets
from orderloom.sources.scratch import checkpoint, make_scratch_uri


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the extract, log dropped row counts by reason and return the valid rows."""
    return etl.run_cleaning(datasets.sales_wide(spark, data_dir)).rows


def preview_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the order date, price and status of a few cleaned rows to spot-check an extract."""
    return (
        load_cleaned(spark, data_dir)
        .select("order_date", "sales_price", "status")
        .limit(count)
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input rows, rows dropped for missing values or status, and output rows."""
    return audit_cleaning(datasets.sales_wide(spark, data_dir), SALES_RULES)


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, output_uri: str | None = None
) -> DataFrame:
    """Quarantine rejected rows in full and return their IDs, checked raw values and reason."""
    raw_df = datasets.sales_wide(spark, data_dir)
    return etl.quarantine_rejects(
        raw_df, output_uri or make_scratch_uri(spark, "quarantine")
    ).select(
        "order_id",
        "order_item_id",
        "customer_id",
        "order_purchase_timestamp",
        "price",
        "order_status",
        REJECT_REASON,
    )


def write_cleaned_sales(
    spark: SparkSession, data_dir: str, output_uri: str | None = None
) -> DataFrame:
    """Write the cleaned rows partitioned by purchase month and summarize each partition."""
    uri = output_uri or make_scratch_uri(spark, "cleaned-by-month")
    return describe_months(write_cleaned(load_cleaned(spark, data_dir), uri))


def normalize_tables(
    spark: SparkSession, data_dir: str, output_uri: str | None = None
) -> DataFrame:
    """Write the eight normalized tables and return a row count reconciliation for each."""
    output_root = output_uri or make_scratch_uri(spark, "tables")
    return etl.normalize(load_cleaned(spark, data_dir), output_root).report


def refresh_table_set(
    spark: SparkSession, data_dir: str, output_uri: str | None = None
) -> DataFrame:
    """Overwrite the extract's nine tables with eight from the increments and compare row counts."""
    output_root = output_uri or make_scratch_uri(spark, "tables")
    extract_uri, increments_uri = (
        datasets.dataset_uri(data_dir, name)
        for name in ("sales_wide", "sales_increments")
    )
    initial_run = etl.run_etl(
        spark,
        extract_uri,
        output_root,
        file_format="parquet",
        definitions=LINKED_TABLES,
    )
    before_df = checkpoint(
        count_table_rows(initial_run.tables).toDF("table_name", "rows_before")
    )
    refresh_run = etl.run_etl(spark, increments_uri, output_root, file_format="parquet")
    after_df = count_table_rows(refresh_run.tables).toDF("table_name", "rows_after")
    return before_df.join(after_df, "table_name", "left")


def load_extract_files(
    spark: SparkSession, data_dir: str, output_uri: str | None = None
) -> DataFrame:
    """Load the landed CSV records into the eight tables and return the per-file load report."""
    records_df = datasets.extract_records(spark, data_dir)
    return load_records(
        records_df, output_uri or make_scratch_uri(spark, "tables")
    ).report


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact row counts for the eight tables without writing them."""
    last_key_columns = {table.name: table.key[-1] for table in SALES_TABLES}
    return count_table_rows(load_tables_once(spark, data_dir, **last_key_columns))


def table_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one address per `customer_unique_id`."""
    return load_tables(spark, data_dir)["customers"]


def table_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customer zip prefixes."""
    return load_tables(spark, data_dir)["geolocation"]


def table_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one address per seller."""
    return load_tables(spark, data_dir)["sellers"]


def table_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product with its categories, listing metrics, weight and dimensions."""
    return load_tables(spark, data_dir)["products"]


def table_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per review, with its free text intact."""
    return load_tables(spark, data_dir)["order_reviews"]


def table_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order payment, deduplicated across items and reviews."""
    return load_tables(spark, data_dir)["order_payments"]


def table_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per delivered or shipped order, with its lifecycle timestamps."""
    return load_tables(spark, data_dir)["orders"]


def table_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per shipped or delivered item, with its price and freight."""
    return load_tables(spark, data_dir)["order_items"]


def table_order_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from the per-order `customer_id` to the stable `customer_unique_id`."""
    return load_tables(spark, data_dir)["order_customer"]


def table_from_custom_definition(
    spark: SparkSession,
    data_dir: str,
    statuses: tuple[str, ...] = ("delivered", "shipped", "canceled"),
    columns: tuple[str, ...] = ORDER_REVIEWS.columns,
    key: tuple[str, ...] = ("review_id", "order_id"),
) -> DataFrame:
    """Extract a custom table; defaults to reviews per order, including canceled orders."""
    rules = replace(SALES_RULES, allowed_statuses=statuses)
    definition = TableDefinition("custom", columns, key)
    cleaned_df = clean(datasets.sales_wide(spark, data_dir), rules)
    return SplitTables(cleaned_df, [definition], rules)[definition.name]
