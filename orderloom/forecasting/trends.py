"""Monthly forecasts by linear trend or exponential smoothing, and a backtest of the trend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lag,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
)

from orderloom.functions.dates import calendar_months_between
from orderloom.functions.money import safe_divide
from orderloom.reports.series import SalesSeries

SERIES_KEY = ("series_kind", "series_name")

_DECIMALS = 6


def explode_category_and_total() -> Column:
    """Explode each row into two, with `SERIES_KEY` set to its category and to the total."""
    return expr("stack(2, 'category', category, 'total', 'all')").alias(*SERIES_KEY)


def forecast_revenue(items: DataFrame, horizon: int = 1) -> DataFrame:
    """Extrapolate the linear trend of total and category revenue over the next `horizon` months."""
    if horizon < 1:
        raise ValueError("The horizon must be at least one month")
    series = SalesSeries.of(items, "category")
    sums = (
        series.totals.select(
            explode_category_and_total(), _month_age(series).alias("age"), "revenue"
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("revenue").alias("total"),
            expr("sum(age * revenue)").alias("aged_total"),
        )
        .withColumn("ahead", explode(sequence(lit(1), lit(horizon))))
    )
    n_months = calendar_months_between(series.first, series.last) + 1
    slope, forecast = _fit_linear_trend(
        n_months, col("total"), col("aged_total"), col("ahead")
    )
    return sums.select(
        *SERIES_KEY,
        add_months(series.last, "ahead").alias("forecast_month"),
        n_months.alias("history_months"),
        F.round(slope, _DECIMALS).alias("monthly_slope"),
        F.round(forecast, _DECIMALS).alias("forecast_revenue"),
    )


def forecast_product_units(items: DataFrame) -> DataFrame:
    """Forecast each product's units by the linear trend since its first month, floored at zero."""
    series = SalesSeries.of(items, "product_id")
    age = _month_age(series)
    units = F.sum("item_count")
    n_months = F.max(age) + 1
    _, forecast = _fit_linear_trend(
        n_months, units, F.sum(age * col("item_count")), lit(1)
    )
    return series.totals.groupBy("product_id").agg(
        add_months(series.last, 1).alias("forecast_month"),
        n_months.alias("history_months"),
        units.alias("units_sold"),
        F.round(greatest(forecast, lit(0.0)), _DECIMALS).alias("forecast_units"),
    )


def smooth_seller_revenue(
    items: DataFrame, alpha: float = 0.5, beta: float = 0.2
) -> DataFrame:
    """Forecast each seller's revenue by Holt's smoothing of level (`alpha`) and trend (`beta`).

    A seller's monthly history fits in a small map, so the recurrence runs as a fold within one row.
    """
    series = SalesSeries.of(items, "seller_id")
    month_entry = struct(_month_age(series), col("revenue").cast("double"))
    sellers = series.totals.groupBy("seller_id").agg(
        F.max(_month_age(series)).alias("oldest"),
        map_from_entries(collect_list(month_entry)).alias("revenue_by_age"),
    )

    def get_revenue(age: Column) -> Column:
        return coalesce(try_element_at("revenue_by_age", age), lit(0.0))

    def update_state(state: Column, age: Column) -> Column:
        level = alpha * get_revenue(age) + (1 - alpha) * (
            state["level"] + state["trend"]
        )
        trend = beta * (level - state["level"]) + (1 - beta) * state["trend"]
        return struct(level.alias("level"), trend.alias("trend"))

    initial_state = struct(
        get_revenue(col("oldest")).alias("level"), lit(0.0).alias("trend")
    )
    remaining_ages = expr("slice(sequence(oldest, 0, -1), 2, oldest)")
    return sellers.withColumn(
        "final", aggregate(remaining_ages, initial_state, update_state)
    ).select(
        "seller_id",
        add_months(series.last, 1).alias("forecast_month"),
        (col("oldest") + 1).alias("history_months"),
        col("final.level").alias("final_level"),
        col("final.trend").alias("final_trend"),
        expr("final.level + final.trend").alias("forecast_revenue"),
    )


def backtest(items: DataFrame) -> DataFrame:
    """Evaluate the trend forecast and two naive baselines on each month with a year of history."""
    series = SalesSeries.of(items, "category")
    by_month = Window.partitionBy("category").orderBy("sales_month")
    prior = by_month.rowsBetween(Window.unboundedPreceding, -1)
    month_index = col("month_no")
    revenue = col("revenue")
    total = F.sum(revenue).over(prior)
    age_weighted_total = (month_index - 1) * total - F.sum(month_index * revenue).over(
        prior
    )
    forecasts = {
        "trend": _fit_linear_trend(month_index, total, age_weighted_total, lit(1))[1],
        "last_month": lag(revenue, 1).over(by_month).cast("double"),
        "last_year": lag(revenue, 12).over(by_month).cast("double"),
    }
    error = F.abs(col("forecast") - revenue)
    return (
        series.gapless()
        .withColumn("month_no", calendar_months_between(series.first, "sales_month"))
        .withColumns(forecasts)
        .filter(month_index >= 12)
        .unpivot(
            ["category", "revenue"], list(forecasts), "forecast_method", "forecast"
        )
        .groupBy("category", "forecast_method")
        .agg(
            count("*").cast("int").alias("test_months"),
            F.round(avg(error), _DECIMALS).alias("mean_abs_error"),
            F.round(safe_divide(F.sum(error), F.sum(F.abs(revenue))), _DECIMALS).alias(
                "weighted_error"
            ),
        )
    )


def _month_age(series: SalesSeries) -> Column:
    """Return each period's age in months, where the last month of the series has age 0."""
    return calendar_months_between(series.period, series.last)


def _fit_linear_trend(
    n_months: Column, total: Column, age_weighted_total: Column, horizon: Column
) -> tuple[Column, Column]:
    """Return the least-squares slope and the forecast `horizon` months after the last month.

    For consecutive months the fit only needs the sum of the values and their age-weighted sum.
    Months without sales add nothing to either, so no gap filling is needed and the sums stay exact.
    """
    n = n_months.cast("double")
    scaled_covariance = (n_months - 1) * total - 2 * age_weighted_total
    slope = coalesce(safe_divide(6 * scaled_covariance, n * (n * n - 1)), lit(0.0))
    return slope, safe_divide(total, n) + slope * ((n - 1) / 2 + horizon)
