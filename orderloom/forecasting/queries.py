"""Forecasting queries over the raw extract in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.forecasting import demand_model, features, outcomes, trends
from orderloom.incremental.backfill import clean_latest_exports
from orderloom.plans.sales import SplitTables
from orderloom.reports.items import load_sold_items, series_columns, sold_items
from orderloom.sources.datasets import sales_increments
from orderloom.sources.formats import store, write_table
from orderloom.sources.scratch import make_scratch_uri


def forecast_next_month_sales(
    spark: SparkSession, data_dir: str, output_uri: str | None = None, horizon: int = 1
) -> DataFrame:
    """Write and return the linear revenue forecast, in total and per category."""
    forecast = trends.forecast_revenue(
        _load_sales_by("category", spark, data_dir), horizon
    )
    return store(forecast, output_uri or make_scratch_uri(spark, "revenue-forecast"))


def forecast_against_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare next month's forecast with the actual revenue in the incremental batches."""
    forecast = trends.forecast_revenue(_load_sales_by("category", spark, data_dir))
    incremental_tables = SplitTables(
        clean_latest_exports(sales_increments(spark, data_dir))
    )
    actual_items = sold_items(incremental_tables, series_columns("category"))
    return outcomes.compare_with_actuals(forecast, actual_items)


def forecast_product_sales(
    spark: SparkSession, data_dir: str, output_uri: str | None = None
) -> DataFrame:
    """Write and return next month's unit forecast, using a linear trend per product."""
    forecast = trends.forecast_product_units(
        _load_sales_by("product_id", spark, data_dir)
    )
    return store(forecast, output_uri or make_scratch_uri(spark, "product-forecast"))


def forecast_seller_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's revenue per seller using exponential smoothing."""
    return trends.smooth_seller_revenue(_load_sales_by("seller_id", spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear forecast and two naive baselines for each category."""
    return trends.backtest(_load_sales_by("category", spark, data_dir))


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's gap-filled monthly series with lag features."""
    return features.seller_features(_load_sales_by("seller_id", spark, data_dir))


def category_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detrended seasonal factor for each category and calendar month."""
    return features.seasonal_factors(_load_sales_by("category", spark, data_dir))


def forecast_category_model(
    spark: SparkSession, data_dir: str, output_uri: str | None = None
) -> DataFrame:
    """Return predicted and actual units per category for the last six months.

    Next month's forecast is included in the result and also written to storage.
    """
    demand = demand_model.predict_demand(_load_sales_by("category", spark, data_dir))
    next_month_forecast = demand.filter("actual_units IS NULL").drop("actual_units")
    write_table(
        next_month_forecast, output_uri or make_scratch_uri(spark, "demand-forecast")
    )
    return demand


def _load_sales_by(key: str, spark: SparkSession, data_dir: str) -> DataFrame:
    return load_sold_items(spark, data_dir, series_columns(key))
