"""Full customer address history (SCD Type 2), which deduplication would reduce to one address."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderloom.operators.runs import find_value_runs


def build_address_history(cleaned: DataFrame) -> DataFrame:
    """Return each customer's zip prefixes with contiguous, non-overlapping validity periods."""
    runs = find_value_runs(
        cleaned, "customer_unique_id", "order_date", "customer_zip_code_prefix"
    )
    return runs.selectExpr(
        "customer_unique_id",
        "int(run_no) AS version_no",
        "customer_zip_code_prefix",
        "run_start AS valid_from",
        "next_start AS valid_to",
        "next_start IS NULL AS is_current",
    )
