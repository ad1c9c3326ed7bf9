"""Compare a revenue forecast with the actual sales reported after it was made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderloom.forecasting.trends import SERIES_KEY, explode_category_and_total
from orderloom.functions.dates import month_start
from orderloom.functions.money import sum_money, safe_divide


def compare_with_actuals(forecast: DataFrame, actual_items: DataFrame) -> DataFrame:
    """Add the actual revenue to date and the error relative to it to each forecast."""
    join_keys = [*SERIES_KEY, "forecast_month"]
    actuals = (
        actual_items.select(explode_category_and_total(), "order_date", "price")
        .groupBy(*SERIES_KEY, month_start("order_date").alias("forecast_month"))
        .agg(sum_money("price").alias("actual_revenue"))
    )
    error = col("forecast_revenue") - col("actual_revenue")
    return (
        forecast.select(*join_keys, "forecast_revenue")
        .join(actuals, join_keys, "left")
        .fillna(0, "actual_revenue")
        .withColumn("error_share", safe_divide(error, "actual_revenue"))
    )
