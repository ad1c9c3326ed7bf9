"""Storage for the cleaned wide table, partitioned by purchase month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from orderloom.functions.dates import month_start
from orderloom.operators.cleaning import CleaningRules
from orderloom.plans.sales import CLEANED_COLUMNS, SALES_RULES
from orderloom.plans.stored_rules import save_rules
from orderloom.schema import to_ddl
from orderloom.sources.partitioned import PartitionedTable

SALES_MONTH = "sales_month"


def open_cleaned_store(spark: SparkSession, uri: str) -> PartitionedTable:
    """Open the cleaned table. Reads filtered on `sales_month` use partition pruning."""
    return PartitionedTable(
        spark, uri, to_ddl({**CLEANED_COLUMNS, SALES_MONTH: "date"}), SALES_MONTH
    )


def with_sales_month(df: DataFrame) -> DataFrame:
    """Add the `sales_month` partition column, derived from `order_date`."""
    return df.withColumn(SALES_MONTH, month_start("order_date"))


def write_cleaned(
    cleaned_df: DataFrame, uri: str, rules: CleaningRules = SALES_RULES
) -> PartitionedTable:
    """Overwrite the table with `cleaned_df`, keeping duplicates, and save the `rules` used."""
    table = open_cleaned_store(cleaned_df.sparkSession, uri)
    table.replace_all(with_sales_month(cleaned_df))
    save_rules(table.spark, uri, rules)
    return table


def describe_months(table: PartitionedTable) -> DataFrame:
    """Return the row count, order count and purchase time range of each monthly partition."""
    return (
        table.read()
        .groupBy(SALES_MONTH)
        .agg(
            count("*").alias("row_count"),
            count_distinct("order_id").alias("order_count"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )
