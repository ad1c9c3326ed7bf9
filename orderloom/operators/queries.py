"""Individual cleaning and table extraction steps, run on the full extract in a data directory.

Each query shows the effect of a single rule on the raw rows in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from orderloom.operators import cleaning
from orderloom.plans.sales import (
    GEOLOCATION,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDERS,
    SALES_RULES,
)
from orderloom.sources.datasets import sales_wide


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows."""
    return sales_wide(spark, data_dir).agg(count("*").alias("row_count"))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw columns according to the cleaning rules."""
    return cleaning.rename_columns(sales_wide(spark, data_dir), SALES_RULES.renames)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the order item columns from the raw rows."""
    return sales_wide(spark, data_dir).select(*ORDER_ITEMS.columns)


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse purchase time and shipping limit as timestamps. Unparseable values become null."""
    df = rename_columns(spark, data_dir).select(*ORDER_ITEMS.key, *SALES_RULES.times)
    return cleaning.parse_times(df, SALES_RULES.times)


def cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse price and freight as doubles. Unparseable values become null."""
    df = rename_columns(spark, data_dir).select(*ORDER_ITEMS.key, *SALES_RULES.numbers)
    return cleaning.parse_numbers(df, SALES_RULES.numbers)


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized rows that have all required values, regardless of status."""
    df = cleaning.standardize(sales_wide(spark, data_dir), SALES_RULES)
    return cleaning.drop_missing(df, SALES_RULES.required)


def filter_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows of delivered or shipped orders, including those with missing values."""
    raw_df = sales_wide(spark, data_dir)
    return cleaning.keep_allowed(raw_df, "order_status", SALES_RULES.allowed_statuses)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the payment columns of raw rows with no nulls in the key, keeping duplicates."""
    return ORDER_PAYMENTS.candidates(sales_wide(spark, data_dir))


def dedup_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one raw row per order, including orders that cleaning would drop."""
    return ORDERS.extract(sales_wide(spark, data_dir))


def dedup_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one raw row per order payment, including payments that cleaning would drop."""
    return ORDER_PAYMENTS.extract(sales_wide(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customer zip prefixes in the raw rows."""
    return GEOLOCATION.extract(sales_wide(spark, data_dir))
