"""Audit data loss from cleaning and deduplication, and check consistency across tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from orderloom.functions.dates import month_start
from orderloom.functions.money import MONEY_TOTAL_TYPE, to_money, sum_money
from orderloom.functions.text import UNKNOWN, fill_unknown
from orderloom.operators.cleaning import (
    REJECT_REASON,
    audit_counts,
    drop_missing,
    standardize,
    with_reject_reason,
)
from orderloom.operators.tables import TableDefinition, union_by_name
from orderloom.plans.sales import (
    ORDER_ITEMS,
    SALES_RULES,
    Tables,
    restore_source_column_names,
)


class ForeignKey(NamedTuple):
    """Constraint that each value of `column` in `from_table` should exist in `to_table`."""

    from_table: str
    to_table: str
    column: str


_ORDER_CHILD_TABLES = ("order_items", "order_payments", "order_reviews")
SALES_FOREIGN_KEYS = (
    *(
        ForeignKey(child_table, "orders", "order_id")
        for child_table in _ORDER_CHILD_TABLES
    ),
    *(
        ForeignKey("orders", child_table, "order_id")
        for child_table in _ORDER_CHILD_TABLES
    ),
    ForeignKey("order_items", "products", "product_id"),
    ForeignKey("order_items", "sellers", "seller_id"),
    ForeignKey("customers", "geolocation", "customer_zip_code_prefix"),
)

ENTITY_ID_COLUMNS = {
    "order": "order_id",
    "customer": "customer_unique_id",
    "seller": "seller_id",
    "product": "product_id",
}


def key_conflicts(df: DataFrame, definitions: Iterable[TableDefinition]) -> DataFrame:
    """Return the keys that have conflicting rows, with the columns that differ."""

    def name_if_conflicting(name: str) -> Column:
        is_partially_null = count(name).between(1, count("*") - 1)
        return when(is_partially_null | (F.min(name) != F.max(name)), name)

    def find_conflicts(table: TableDefinition) -> DataFrame:
        versions_df = table.candidates(df).groupBy(*table.columns).count()
        key_stats_df = versions_df.groupBy(*table.key).agg(
            lit(table.name).alias("table_name"),
            concat_ws("|", *table.key).alias("key_value"),
            F.sum("count").alias("row_count"),
            count("*").alias("version_count"),
            concat_ws(",", *map(name_if_conflicting, table.attributes)).alias(
                "differing_columns"
            ),
        )
        return key_stats_df.filter("version_count > 1").drop(*table.key)

    return union_by_name(
        find_conflicts(table) for table in definitions if table.attributes
    )


def audit_order_fanout(cleaned_df: DataFrame) -> DataFrame:
    """Compare rows per order with items x payments x reviews, and wide with item price totals."""
    wide_df = restore_source_column_names(cleaned_df)
    order_stats_df = wide_df.groupBy("order_id").agg(
        count("*").alias("wide_rows"),
        count_distinct("order_item_id").alias("item_count"),
        count_distinct("payment_sequential").alias("payment_count"),
        count_distinct("review_id").alias("review_count"),
        sum_money(to_money("price")).alias("wide_price"),
    )
    item_totals_df = (
        ORDER_ITEMS.extract(wide_df)
        .groupBy("order_id")
        .agg(F.sum(to_money("price")).alias("price"))
    )
    items_by_payments_sql = (
        "try_multiply(greatest(item_count, 1), greatest(payment_count, 1))"
    )
    expected_rows_sql = (
        f"try_multiply({items_by_payments_sql}, greatest(review_count, 1))"
    )
    return order_stats_df.join(item_totals_df, "order_id", "left").selectExpr(
        "order_id",
        "wide_rows",
        "item_count",
        "payment_count",
        "review_count",
        f"{expected_rows_sql} AS expected_rows",
        f"wide_rows - {expected_rows_sql} AS surplus_rows",
        "wide_price",
        "coalesce(price, 0) AS item_price",
    )


def missing_links(
    tables: Tables, foreign_keys: Sequence[ForeignKey] = SALES_FOREIGN_KEYS
) -> DataFrame:
    """Check referential integrity: count checked, null-key and unmatched rows per foreign key."""
    columns = dict.fromkeys(fk.column for fk in foreign_keys)
    return union_by_name(
        _check_foreign_keys(
            tables, column, [fk for fk in foreign_keys if fk.column == column]
        )
        for column in columns
    )


def _check_foreign_keys(
    tables: Tables, column: str, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Check all foreign keys on `column` without a join, using per-table counts of each value."""
    table_names = list(
        dict.fromkeys(
            name for fk in foreign_keys for name in (fk.from_table, fk.to_table)
        )
    )
    keys_df = union_by_name(
        tables[name].select(column, lit(name).alias("table")) for name in table_names
    )
    counts_df = keys_df.groupBy(column).agg(
        *(count_if(col("table") == name).alias(name) for name in table_names)
    )

    def build_metrics(fk: ForeignKey) -> Column:
        row_count = col(fk.from_table)
        is_unmatched = isnotnull(column) & (col(fk.to_table) == 0)
        return struct(
            lit(fk.from_table).alias("from_table"),
            lit(fk.to_table).alias("to_table"),
            F.sum(row_count).alias("checked_rows"),
            F.sum(when(isnull(column), row_count)).alias("null_links"),
            F.sum(when(is_unmatched, row_count)).alias("unmatched_rows"),
        )

    metrics_df = counts_df.agg(
        array(*map(build_metrics, foreign_keys)).alias("outcomes")
    )
    return metrics_df.select(inline("outcomes")).fillna(0)


def find_dropped_entities(raw_df: DataFrame) -> DataFrame:
    """Return the orders, customers, sellers and products whose rows are all dropped by cleaning."""
    id_columns = [
        col(column).alias(entity) for entity, column in ENTITY_ID_COLUMNS.items()
    ]
    return (
        with_reject_reason(raw_df, SALES_RULES)
        .unpivot(REJECT_REASON, id_columns, "entity_type", "entity_id")
        .filter(isnotnull("entity_id"))
        .groupBy("entity_type", "entity_id")
        .agg(*audit_counts(col(REJECT_REASON)))
        .filter("output_rows = 0")
        .drop("input_rows", "output_rows")
    )


def reconcile_payments(tables: Tables) -> DataFrame:
    """Compare each order's amount due, including freight, with the amount paid."""
    charges_df = tables["order_items"].select(
        "order_id",
        explode(array(to_money("price"), to_money("freight_value"))).alias("amount"),
    )
    payments_df = tables["order_payments"].select(
        "order_id", to_money("payment_value").alias("amount")
    )
    due_df = charges_df.groupBy("order_id").agg(F.sum("amount").alias("amount_due"))
    paid_df = payments_df.groupBy("order_id").agg(F.sum("amount").alias("amount_paid"))
    difference = (col("amount_paid") - col("amount_due")).cast(MONEY_TOTAL_TYPE)
    payment_status = (
        when(difference == 0, "matched")
        .when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
        .otherwise(UNKNOWN)
    )
    return (
        tables["orders"]
        .select("order_id")
        .join(due_df, "order_id", "left")
        .join(paid_df, "order_id", "left")
        .withColumns({"difference": difference, "verdict": payment_status})
    )


def order_outcomes(raw_df: DataFrame) -> DataFrame:
    """Count orders by month and status, including those excluded by the status filter."""
    orders_df = (
        drop_missing(standardize(raw_df, SALES_RULES), ["order_id", "order_date"])
        .groupBy("order_id")
        .agg(
            month_start(F.min("order_date")).alias("sales_month"),
            fill_unknown(F.min("status")).alias("order_status"),
        )
    )
    counts_df = orders_df.groupBy("sales_month", "order_status").agg(
        count("*").alias("order_count")
    )
    monthly_total = F.sum("order_count").over(Window.partitionBy("sales_month"))
    return counts_df.withColumn("order_share", col("order_count") / monthly_total)
