"""Recurring job that merges an incremental batch, then recomputes the metrics and forecast."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from orderloom.forecasting.trends import forecast_revenue
from orderloom.incremental.merges import LiveTableSet
from orderloom.operators.cleaning import clean
from orderloom.reports.items import series_columns, sold_items, sold_orders
from orderloom.reports.revenue import monthly_metrics
from orderloom.session import run_concurrently
from orderloom.sources.files import join_uri
from orderloom.sources.formats import store


class RefreshResult(NamedTuple):
    """The persisted monthly metrics and revenue forecast (total and per category)."""

    metrics: DataFrame
    forecast: DataFrame

    def by_month(self) -> DataFrame:
        """Return the union of the monthly actuals and the total forecast for later months."""
        month_col, *metric_cols = self.metrics.columns
        actuals = self.metrics.selectExpr(
            month_col, "'actual' AS row_kind", *metric_cols
        )
        total_forecast = self.forecast.filter("series_kind = 'total'").selectExpr(
            f"forecast_month AS {month_col}",
            "'forecast' AS row_kind",
            "forecast_revenue",
        )
        return actuals.unionByName(total_forecast, allowMissingColumns=True)


def refresh(
    tables: LiveTableSet, raw_batch: DataFrame, output_root: str, horizon: int = 1
) -> RefreshResult:
    """Merge a raw batch into linked live tables and overwrite both reports in `output_root`.

    Late orders, corrections and cancellations revise earlier months. Only the batch and the
    stored tables are read, and the operation is idempotent.
    """

    def refresh_metrics() -> DataFrame:
        orders = sold_orders(sales_tables, with_address=False)
        return store(monthly_metrics(orders), join_uri(output_root, "final_metrics"))

    def refresh_forecast() -> DataFrame:
        items = sold_items(sales_tables, series_columns("category"))
        return store(
            forecast_revenue(items, horizon), join_uri(output_root, "forecast")
        )

    tables.merge(clean(raw_batch, tables.cleaning_rules()), raw=raw_batch)
    sales_tables = tables.read_sold()
    return RefreshResult(
        *run_concurrently(
            tables.spark, lambda job: job(), [refresh_metrics, refresh_forecast]
        )
    )
