"""Monetary amounts as exact decimals, so that sums do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def to_money(column: str) -> Column:
    """Round an amount to the nearest cent, with ties away from zero; null on NaN or overflow."""
    return col(column).try_cast(MONEY_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts, treating nulls and empty groups as zero."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, since decimal division loses precision; null if `denominator` is 0."""
    numerator, denominator = (
        col(arg) if isinstance(arg, str) else arg for arg in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))
