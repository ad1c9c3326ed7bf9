"""Sales facts at item and order grain, which can be summed without double counting.

All attributes are added by left joins on unique keys, so no rows are dropped or duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from orderloom.functions.money import to_money
from orderloom.functions.text import fill_unknown
from orderloom.operators.joins import skew_aware_join
from orderloom.plans.sales import ORDER_CUSTOMER, Tables, load_tables, load_tables_once
from orderloom.schema import SchemaError

_CUSTOMER_TABLES = ("orders", "order_customer", "customers")
# Maps each sold-item column to the tables it requires in addition to order_items.
_SOURCE_TABLES_BY_COLUMN = {
    "order_id": (),
    "order_item_id": (),
    "order_date": ("orders",),
    "customer_unique_id": _CUSTOMER_TABLES,
    "customer_zip_code_prefix": _CUSTOMER_TABLES,
    "customer_state": _CUSTOMER_TABLES,
    "product_id": (),
    "category": ("products",),
    "seller_id": (),
    "seller_zip_code_prefix": ("sellers",),
    "seller_state": ("sellers",),
    "price": (),
    "freight": (),
}
_LAST_REQUIRED_COLUMN = {
    "order_items": "freight_value",
    "orders": "order_purchase_timestamp",
    "order_customer": "customer_unique_id",
    "customers": "customer_state",
    "products": "product_category_name",
    "sellers": "seller_state",
}
_PURCHASE_COLUMNS = (
    "order_date",
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_state",
)


def series_columns(key: str) -> tuple[str, ...]:
    """Return the sold-item columns required to build a sales time series per `key`."""
    return key, "order_date", "price"


def sold_items(
    tables: Tables, columns: Sequence[str] = tuple(_SOURCE_TABLES_BY_COLUMN)
) -> DataFrame:
    """Return each order item with its order date, customer, category, seller and exact amounts.

    Requesting fewer `columns` skips joins that Spark cannot prune once a skewed key is split.
    """
    items = tables["order_items"]
    required_tables = _get_required_tables(columns)
    enriched_items = items
    for name, join_key in (
        ("products", "product_id"),
        ("sellers", "seller_id"),
        ("orders", "order_id"),
    ):
        if name in required_tables:
            needs_customer = name == "orders" and "customers" in required_tables
            dimension_df = (
                with_customer(tables[name], tables) if needs_customer else tables[name]
            )
            enriched_items = skew_aware_join(
                enriched_items, dimension_df, join_key, keys_like=items
            )
    derived_columns = {
        "order_date": col("order_purchase_timestamp"),
        "customer_state": fill_unknown("customer_state"),
        "category": fill_unknown("product_category_name"),
        "seller_state": fill_unknown("seller_state"),
        "price": to_money("price"),
        "freight": to_money("freight_value"),
    }
    return enriched_items.select(
        *(derived_columns.get(name, col(name)).alias(name) for name in columns)
    )


def sold_orders(tables: Tables, with_address: bool = True) -> DataFrame:
    """Return the orders that have items, with date, customer, `item_count`, price and freight.

    Items are aggregated first, so even a very large order contributes one row to each join.
    Setting `with_address=False` skips the join with the customers table.
    """
    totals = (
        tables["order_items"]
        .groupBy("order_id")
        .agg(
            count("*").alias("item_count"),
            F.sum(to_money("price")).alias("price"),
            F.sum(to_money("freight_value")).alias("freight"),
        )
    )
    orders = totals.join(tables["orders"], "order_id", "left")
    if with_address:
        return with_purchase(orders, tables).select(*totals.columns, *_PURCHASE_COLUMNS)
    dated_orders = orders.withColumnRenamed("order_purchase_timestamp", "order_date")
    dated_orders = dated_orders.select(*totals.columns, "order_date", "customer_id")
    joined_df = skew_aware_join(
        dated_orders,
        _get_order_customer(tables),
        "customer_id",
        keys_like=tables["orders"],
    )
    return joined_df.select(*totals.columns, "order_date", "customer_unique_id")


def with_customer(orders: DataFrame, tables: Tables) -> DataFrame:
    """Enrich orders with `customer_unique_id` and the customer's address."""
    customers = skew_aware_join(
        _get_order_customer(tables), tables["customers"], "customer_unique_id"
    )
    return skew_aware_join(orders, customers, "customer_id", keys_like=tables["orders"])


def with_purchase(orders: DataFrame, tables: Tables) -> DataFrame:
    """Enrich orders with `order_date`, `customer_unique_id` and the customer's address."""
    return with_customer(orders, tables).withColumns(
        {
            "order_date": col("order_purchase_timestamp"),
            "customer_state": fill_unknown("customer_state"),
        }
    )


def load_sold_items(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = tuple(_SOURCE_TABLES_BY_COLUMN),
) -> DataFrame:
    """Load sold items from the extract in `data_dir`."""
    return sold_items(_load_required_tables(spark, data_dir, columns), columns)


def load_sold_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sold orders from the extract in `data_dir`."""
    return sold_orders(_load_required_tables(spark, data_dir, _PURCHASE_COLUMNS))


def _get_order_customer(tables: Tables) -> DataFrame:
    if ORDER_CUSTOMER.name not in tables:
        raise SchemaError(
            f"Reports need the link table {ORDER_CUSTOMER.name}; store it too"
        )
    return tables[ORDER_CUSTOMER.name]


def _get_required_tables(columns: Sequence[str]) -> set[str]:
    return {"order_items"}.union(*(_SOURCE_TABLES_BY_COLUMN[name] for name in columns))


def _load_required_tables(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> Tables:
    """Load the tables required for `columns`.

    For up to two tables, column-pruned scans are cheaper than materializing the cleaned rows.
    """
    last_required_columns = {
        name: _LAST_REQUIRED_COLUMN[name] for name in _get_required_tables(columns)
    }
    return (load_tables_once if len(last_required_columns) > 2 else load_tables)(
        spark, data_dir, **last_required_columns
    )
