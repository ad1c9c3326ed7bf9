"""A pooled model of monthly demand across all categories.

A single category has too little history to learn its own seasonality and trend. Instead, four
baseline forecasts are computed per category and month, and ridge regression across all categories
learns their ensemble weights. The weights are refitted for each forecast month on prior months only.
Spark aggregates each month's normal equations once, so a fit only sums those of the prior months.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    expr,
    greatest,
    lag,
    least,
    lit,
    when,
)

from orderloom.functions.money import safe_divide
from orderloom.operators.joins import skew_aware_join
from orderloom.reports.series import SalesSeries
from orderloom.session import create_report_df
from orderloom.sources.scratch import checkpoint

_BASELINE_COLUMNS = ("same_again", "by_last_share", "by_year_share", "by_season_share")
# Regularization towards equal weights, with a strength equivalent to about this many units sold.
_RIDGE_PENALTY = 10.0
# Exponential decay factor: the weight of each month relative to the following month.
_DECAY = 0.7


def predict_demand(items: DataFrame, test_months: int = 6) -> DataFrame:
    """Predict units per category for the last `test_months` months and the next month."""
    series = SalesSeries.of(items, "category")
    test_start = add_months(series.last, 1 - test_months)
    monthly = series.gapless(
        least(series.first, test_start), add_months(series.last, 1)
    )
    baselines = checkpoint(
        _with_baseline_forecasts(monthly.withColumnRenamed("item_count", "units"))
    )

    equations = sorted(_normal_equations(baselines).collect())
    weight_rows = [
        (equations[index].sales_month, _fit_ridge(equations[:index]))
        for index in range(len(equations))[-test_months - 1 :]
    ]
    weights = create_report_df(
        items.sparkSession, weight_rows, "sales_month date, weights array<double>"
    )
    prediction = sum(
        col("weights")[index] * col(name)
        for index, name in enumerate(_BASELINE_COLUMNS)
    )
    return baselines.join(weights, "sales_month").select(
        "category",
        "sales_month",
        when(col("sales_month") <= series.last, col("units")).alias("actual_units"),
        greatest(prediction, lit(0.0)).alias("predicted_units"),
    )


def _forecast_market_totals(monthly: DataFrame) -> DataFrame:
    """Sum units per month and forecast each total as the prior-year value times recent growth."""
    # These unpartitioned windows only hold one row per calendar month.
    by_month = Window.orderBy("sales_month")
    recent = by_month.rowsBetween(-6, -1)
    prior_year = col("year_before")
    comparable = when(prior_year > 0, col("market"))
    yoy_growth = safe_divide(
        F.sum(comparable).over(recent), F.sum(prior_year).over(recent)
    )
    expected = coalesce(
        when(prior_year > 0, prior_year * yoy_growth),
        lag("market", 1, 0).over(by_month),
    )
    return (
        monthly.groupBy("sales_month")
        .agg(F.sum("units").alias("market"))
        .withColumn("year_before", lag("market", 12).over(by_month))
        .select("sales_month", "market", expected.alias("expected_market"))
    )


def _with_baseline_forecasts(monthly: DataFrame) -> DataFrame:
    """Add a naive last-month baseline and three based on past market share and expected totals."""
    by_month = Window.partitionBy("category").orderBy("sales_month")

    def market_share(*frames: tuple[int, int]) -> Column:
        def sum_over_frames(column: str) -> Column:
            frame_sums = (
                F.sum(column).over(by_month.rowsBetween(*frame)) for frame in frames
            )
            return sum(coalesce(frame_sum, lit(0)) for frame_sum in frame_sums)

        return safe_divide(sum_over_frames("units"), sum_over_frames("market"))

    annual_share = coalesce(market_share((-12, -1)), lit(0.0))
    shares = (
        market_share((-1, -1)),
        annual_share,
        market_share((-13, -11), (-25, -23)),
    )
    baselines = [
        lag("units", 1, 0).over(by_month).cast("double"),
        *(coalesce(share, annual_share) * col("expected_market") for share in shares),
    ]
    with_market = skew_aware_join(
        monthly, _forecast_market_totals(monthly), "sales_month"
    )
    return with_market.withColumns(dict(zip(_BASELINE_COLUMNS, baselines, strict=True)))


def _normal_equations(baselines: DataFrame) -> DataFrame:
    """Sum X'W[X y] per month. Count variance scales with the mean, so W is its inverse."""
    variance = f"(1 + ({' + '.join(_BASELINE_COLUMNS)}) / {len(_BASELINE_COLUMNS)})"
    sums = [
        f"sum({a} * {b} / {variance})"
        for a in _BASELINE_COLUMNS
        for b in (*_BASELINE_COLUMNS, "units")
    ]
    return baselines.groupBy("sales_month").agg(array(*map(expr, sums)).alias("sums"))


def _fit_ridge(prior_equations: Sequence[Row]) -> list[float]:
    n_features = len(_BASELINE_COLUMNS)
    sums = np.zeros((n_features, n_features + 1))
    for row in prior_equations:
        sums = _DECAY * sums + np.reshape(row.sums, sums.shape)
    gram = sums[:, :n_features] + _RIDGE_PENALTY * np.eye(n_features)
    moments = sums[:, n_features] + _RIDGE_PENALTY / n_features
    return np.linalg.solve(gram, moments).tolist()
