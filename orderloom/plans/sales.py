"""Declarative sales data model: cleaning rules and table definitions for the wide extract."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.cleaning import CleaningRules, clean, rename_columns
from orderloom.operators.tables import (
    RowSelector,
    TableDefinition,
    validate_definitions,
)
from orderloom.schema import SALES_COLUMNS
from orderloom.sources import datasets
from orderloom.sources.scratch import spilled

Tables = Mapping[str, DataFrame]

# A valid sale has an order ID, customer ID, timestamp and price, and is shipped or delivered.
SALES_RULES = CleaningRules(
    renames={
        "order_purchase_timestamp": "order_date",
        "price": "sales_price",
        "order_status": "status",
    },
    times=("order_date", "shipping_limit_date"),
    numbers=("sales_price", "freight_value"),
    required=("order_id", "customer_id", "order_date", "sales_price"),
    status_column="status",
    allowed_statuses=("delivered", "shipped"),
)

# Table columns and keys use the source column names. When rows with the same key conflict, column
# order determines which row deduplication keeps.
CUSTOMERS = TableDefinition(
    "customers",
    columns=(
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    key=("customer_unique_id",),
)
GEOLOCATION = TableDefinition(
    "geolocation",
    columns=("customer_zip_code_prefix",),
    key=("customer_zip_code_prefix",),
)
SELLERS = TableDefinition(
    "sellers",
    columns=("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    key=("seller_id",),
)
PRODUCTS = TableDefinition(
    "products",
    columns=(
        "product_id",
        "product_category_name",
        "product_category_name_english",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    key=("product_id",),
)
ORDER_REVIEWS = TableDefinition(
    "order_reviews",
    columns=(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    key=("review_id",),
)
ORDER_PAYMENTS = TableDefinition(
    "order_payments",
    columns=(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    key=("order_id", "payment_sequential"),
)
ORDERS = TableDefinition(
    "orders",
    columns=(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    key=("order_id",),
)
ORDER_ITEMS = TableDefinition(
    "order_items",
    columns=(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    key=("order_id", "order_item_id"),
)
SALES_TABLES = (
    CUSTOMERS,
    GEOLOCATION,
    SELLERS,
    PRODUCTS,
    ORDER_REVIEWS,
    ORDER_PAYMENTS,
    ORDERS,
    ORDER_ITEMS,
)

# Orders and customers have no common join key, so customer reports need this mapping table.
ORDER_CUSTOMER = TableDefinition(
    "order_customer",
    columns=("customer_id", "customer_unique_id"),
    key=("customer_id",),
)
LINKED_TABLES = (*SALES_TABLES, ORDER_CUSTOMER)


def _type_after_cleaning(name: str) -> str:
    cleaned_name = SALES_RULES.renames.get(name, name)
    if cleaned_name in SALES_RULES.times:
        return "timestamp"
    return "double" if cleaned_name in SALES_RULES.numbers else SALES_COLUMNS[name]


# Column types after cleaning, keyed by table column name and by cleaned column name respectively.
TABLE_COLUMNS = {name: _type_after_cleaning(name) for name in SALES_COLUMNS}
CLEANED_COLUMNS = {
    SALES_RULES.renames.get(name, name): data_type
    for name, data_type in TABLE_COLUMNS.items()
}


def restore_source_column_names(
    cleaned_df: DataFrame, rules: CleaningRules = SALES_RULES
) -> DataFrame:
    """Restore the source names of the columns renamed during cleaning."""
    return rename_columns(cleaned_df, {new: old for old, new in rules.renames.items()})


class SplitTables(Mapping[str, DataFrame]):
    """Normalized tables by name. Definitions are validated eagerly; plans are built on access."""

    def __init__(
        self,
        cleaned_df: DataFrame,
        definitions: Sequence[TableDefinition] = LINKED_TABLES,
        rules: CleaningRules = SALES_RULES,
        row_selector: RowSelector | None = None,
    ) -> None:
        self._rows = restore_source_column_names(cleaned_df, rules)
        self._pick = row_selector
        self._definitions = {definition.name: definition for definition in definitions}
        validate_definitions(definitions, self._rows)

    def __getitem__(self, name: str) -> DataFrame:
        return self._definitions[name].extract(self._rows, self._pick)

    def __contains__(self, name: object) -> bool:
        return name in self._definitions

    def __iter__(self) -> Iterator[str]:
        return iter(self._definitions)

    def __len__(self) -> int:
        return len(self._definitions)


def load_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's rows for delivered or shipped orders with all required values."""
    return clean(datasets.sales_wide(spark, data_dir), SALES_RULES)


def load_cleaned_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned incremental batches in `data_dir`, with batch ID and export time."""
    return clean(datasets.sales_increments(spark, data_dir), SALES_RULES)


def load_tables(spark: SparkSession, data_dir: str, **last_columns: str) -> Tables:
    """Return the nine tables built from the extract in `data_dir`, without writing them.

    Spark cannot prune columns used as deduplication tie-breakers. Pass a table's last required
    column, e.g. `order_reviews="review_score"`, to avoid reading and shuffling the later ones.
    """
    definitions = [
        table.up_to(last_columns.get(table.name, table.columns[-1]))
        for table in LINKED_TABLES
    ]
    return SplitTables(load_cleaned(spark, data_dir), definitions)


def load_tables_once(spark: SparkSession, data_dir: str, **last_columns: str) -> Tables:
    """Like `load_tables`, but return only the named tables and scan and clean the extract once.

    The required cleaned columns are materialized as Parquet, from which each table reads its own.
    """
    definitions = [
        table.up_to(last_columns[table.name])
        for table in LINKED_TABLES
        if table.name in last_columns
    ]
    columns = {
        SALES_RULES.renames.get(name, name)
        for table in definitions
        for name in table.columns
    }
    return SplitTables(
        spilled(load_cleaned(spark, data_dir).select(*sorted(columns))), definitions
    )
