"""Post-normalization stage: clean each table in a stored table set and write a new set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from orderloom.functions.money import to_money
from orderloom.operators.tables import count_table_rows, union_by_name
from orderloom.plans.etl import EtlResult
from orderloom.plans.sales import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    Tables,
)
from orderloom.quality import places, repairs
from orderloom.sources.files import require_source_outside_output
from orderloom.sources.table_set import read_table_set, write_table_set

_REPAIRED_COLUMNS = {
    CUSTOMERS: ("customer_city",),
    PRODUCTS: repairs.MEASURES,
    ORDER_REVIEWS: ("review_score", "review_comment_title", "review_comment_message"),
}
# Output tables that list the flagged keys and their data quality faults.
FAULT_TABLES = {ORDERS: "order_faults", ORDER_ITEMS: "order_item_faults"}


def clean_tables(tables: Tables) -> dict[str, DataFrame]:
    """Repair cities, product measurements and reviews, and add fault tables for orders and items.

    No rows are dropped. Orders and items are only flagged, since their correct values are unknown.
    """
    customers = tables[CUSTOMERS.name]
    products = tables[PRODUCTS.name]
    standardized_customers = places.with_standard_city(customers)
    measures = repairs.fill_product_measures(products).select(
        *PRODUCTS.key, *repairs.MEASURES
    )
    repaired_tables = {
        CUSTOMERS.name: standardized_customers.withColumn(
            "customer_city", col("standard_city")
        ),
        PRODUCTS.name: products.drop(*repairs.MEASURES).join(
            measures, list(PRODUCTS.key)
        ),
        ORDER_REVIEWS.name: tables[ORDER_REVIEWS.name].withColumns(
            repairs.tidy_review_values()
        ),
    }
    items = tables[ORDER_ITEMS.name].withColumn("price", to_money("price"))
    return {
        **{
            name: repaired_tables.get(name, table).select(table.columns)
            for name, table in tables.items()
        },
        FAULT_TABLES[ORDERS]: repairs.timeline_faults(tables[ORDERS.name]),
        FAULT_TABLES[ORDER_ITEMS]: repairs.suspect_prices(items),
    }


def run_table_cleaning(
    spark: SparkSession, source_root: str, output_root: str
) -> EtlResult:
    """Apply `clean_tables` to the table set at `source_root` and overwrite `output_root`.

    The source is not modified. The report compares the two stored sets and counts the changed and
    flagged rows in each table.
    """
    require_source_outside_output(spark, source_root, output_root)
    source_tables = read_table_set(spark, source_root)
    output_tables = write_table_set(spark, clean_tables(source_tables), output_root)
    change_counts = union_by_name(
        _count_changes(
            source_tables[table.name], output_tables[table.name], table.key, columns
        ).withColumn("table_name", lit(table.name))
        for table, columns in _REPAIRED_COLUMNS.items()
    )
    flagged_keys = {
        table.name: output_tables[name].select(*table.key).distinct()
        for table, name in FAULT_TABLES.items()
    }
    report = (
        count_table_rows({name: output_tables[name] for name in source_tables})
        .join(change_counts, "table_name", "left")
        .join(
            count_table_rows(flagged_keys).toDF("table_name", "flagged_rows"),
            "table_name",
            "left",
        )
    )
    return EtlResult(output_tables, report.fillna(0))


def _count_changes(
    before_df: DataFrame,
    after_df: DataFrame,
    key_columns: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    changes_per_row = sum(
        expr(f"int(NOT before.{name} <=> after.{name})") for name in columns
    )
    joined_df = before_df.alias("before").join(
        after_df.alias("after"), list(key_columns)
    )
    return joined_df.agg(
        count_if(changes_per_row > 0).alias("changed_rows"),
        F.sum(changes_per_row).alias("changed_values"),
    )
