"""Time-based train/test split, so that models are evaluated on later data, as in production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months

from orderloom.functions.dates import date_literal, month_start

HELD_OUT_MONTHS = 6


def holdout_start(
    df: DataFrame, time_col: str, months: int = HELD_OUT_MONTHS
) -> Column:
    """Return the start of the last `months` calendar months as a literal; 0 means no holdout."""
    (start,) = df.agg(add_months(month_start(F.max(time_col)), 1 - months)).first()
    return date_literal(start).cast("timestamp")
