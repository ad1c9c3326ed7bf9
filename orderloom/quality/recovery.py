"""Recover rows that were rejected only because of nonstandard formatting.

Only unambiguous formats are repaired. A date-only value has no time of day, `03/04/2023` may be in
March or April, and `1,250` may mean 1250 or 1.25, so those rows stay rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lower, regexp_replace, trim

from orderloom.operators.cleaning import clean
from orderloom.plans.sales import SALES_RULES


def recover_rows(rejected_df: DataFrame) -> DataFrame:
    """Repair quarantined rows, rerun cleaning, and return the rows that now pass."""
    repaired_columns = {
        "order_status": lower(trim("order_status")),
        "order_purchase_timestamp": _repair_timestamp("order_purchase_timestamp"),
        "shipping_limit_date": _repair_timestamp("shipping_limit_date"),
        "price": _repair_amount("price"),
        "freight_value": _repair_amount("freight_value"),
    }
    return clean(rejected_df.withColumns(repaired_columns), SALES_RULES)


def _repair_timestamp(column: str) -> Column:
    """Trim spaces, drop fractional seconds, and replace a `T` separator with a space."""
    return regexp_replace(
        trim(column), r"\A([\d-]{10})[T ]([\d:]{8})(?:\.\d+)?\z", "$1 $2"
    )


def _repair_amount(column: str) -> Column:
    """Strip a leading `$` and treat a comma before the last one or two digits as a decimal point."""
    stripped = regexp_replace(trim(column), r"\A\$ *", "")
    return regexp_replace(stripped, r",(\d{1,2})\z", ".$1")
