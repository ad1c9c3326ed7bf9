"""Schema definitions for the sales feed, and helpers for validating required columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping

# One row per item x payment x review of an order. Purchase time, shipping limit, price and freight
# stay strings until the cleaning step parses them. "lenght" is misspelled in the source feed.
SALES_COLUMNS = {
    "order_id": "string",
    "customer_id": "string",
    "order_status": "string",
    "order_purchase_timestamp": "string",
    "order_approved_at": "timestamp",
    "order_delivered_carrier_date": "timestamp",
    "order_delivered_customer_date": "timestamp",
    "order_estimated_delivery_date": "timestamp",
    "order_item_id": "bigint",
    "shipping_limit_date": "string",
    "price": "string",
    "freight_value": "string",
    "customer_unique_id": "string",
    "customer_zip_code_prefix": "string",
    "customer_city": "string",
    "customer_state": "string",
    "seller_id": "string",
    "seller_zip_code_prefix": "string",
    "seller_city": "string",
    "seller_state": "string",
    "product_id": "string",
    "product_category_name": "string",
    "product_category_name_english": "string",
    "product_name_lenght": "int",
    "product_description_lenght": "int",
    "product_photos_qty": "int",
    "product_weight_g": "int",
    "product_length_cm": "int",
    "product_height_cm": "int",
    "product_width_cm": "int",
    "payment_sequential": "int",
    "payment_type": "string",
    "payment_installments": "int",
    "payment_value": "double",
    "review_id": "string",
    "review_score": "int",
    "review_comment_title": "string",
    "review_comment_message": "string",
    "review_creation_date": "timestamp",
    "review_answer_timestamp": "timestamp",
}

# Incremental batches add each row's batch ID and the export time of its order.
BATCH_METADATA_COLUMNS = {"batch_id": "bigint", "exported_at": "timestamp"}
INCREMENT_COLUMNS = {**BATCH_METADATA_COLUMNS, **SALES_COLUMNS}

RECORD_COLUMNS = {
    "record_id": "bigint",
    "file_uri": "string",
    "header_line": "string",
    "record_text": "string",
}
POINT_COLUMNS = {"zip_code_prefix": "string", "lat": "double", "lng": "double"}


class SchemaError(ValueError):
    """Raised when a table or definition does not have the columns a job requires."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a name-to-type mapping to a Spark DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(
    actual: Iterable[str], required: Iterable[str], context: str
) -> None:
    """Raise `SchemaError` unless every required column is present exactly once."""
    occurrences = Counter(actual)
    errors = [
        f"{name} is {'repeated' if occurrences[name] else 'missing'}"
        for name in required
        if occurrences[name] != 1
    ]
    if errors:
        raise SchemaError(f"{context}: column " + ", ".join(errors))


def make_unique_column_name(columns: Iterable[str], base_name: str) -> str:
    """Return a temporary column name that does not collide with `columns`, ignoring their case."""
    existing_names = {column.lower() for column in columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
