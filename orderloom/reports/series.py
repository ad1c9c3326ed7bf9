"""Sales time series: totals per key and period, with optional gap filling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_trunc, explode, expr, sequence

from orderloom.functions.dates import date_literal
from orderloom.functions.money import sum_money
from orderloom.operators.cleaning import drop_missing
from orderloom.sources.scratch import checkpoint


@dataclass(frozen=True)
class SalesSeries:
    """Daily or monthly `item_count` and `revenue` per key, with the overall sales date range.

    Each key has at most one row per period, so its window partition is bounded by the number of
    periods, regardless of how many items it has.
    """

    totals: DataFrame
    key: str
    unit: str
    first: Column
    last: Column

    @classmethod
    def of(cls, items: DataFrame, key: str, unit: str = "month") -> SalesSeries:
        """Aggregate items by key and period, and checkpoint the totals.

        Items with a missing key are excluded from the series but still count toward the date range.
        """
        period = f"sales_{unit}"
        totals = checkpoint(
            items.groupBy(
                key, date_trunc(unit, "order_date").cast("date").alias(period)
            ).agg(count("*").alias("item_count"), sum_money("price").alias("revenue"))
        )
        return cls(drop_missing(totals, [key]), key, unit, *span(totals, period))

    @property
    def period(self) -> str:
        return f"sales_{self.unit}"

    def gapless(
        self, first: Column | None = None, last: Column | None = None
    ) -> DataFrame:
        """Return a row for every key and period from `first` to `last`; see `fill_gaps`.

        The bounds default to the date range of the series.
        """
        first = self.first if first is None else first
        last = self.last if last is None else last
        return fill_gaps(self.totals, [self.key], self.period, self.unit, first, last)


def span(df: DataFrame, period: str) -> tuple[Column, Column]:
    """Return a column's minimum and maximum dates as literals, which are null if `df` is empty."""
    min_date, max_date = df.agg(F.min(period), F.max(period)).first()
    return date_literal(min_date), date_literal(max_date)


def fill_gaps(
    totals: DataFrame,
    key_columns: Sequence[str],
    period: str,
    unit: str,
    first: Column,
    last: Column,
) -> DataFrame:
    """Return a row for every key and period from `first` to `last`, zero-filling missing periods.

    The bounds may be aggregate expressions evaluated per key, such as `min(period)`.
    """
    periods = sequence(first, last, expr(f"INTERVAL 1 {unit}"))
    date_spine = (
        totals.groupBy(*key_columns)
        .agg(periods.alias(period))
        .withColumn(period, explode(period))
    )
    return date_spine.join(totals, [*key_columns, period], "left").fillna(0)
