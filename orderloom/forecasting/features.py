"""Features for forecasting models: lagged sales and seasonal factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, avg, col, count, lead, month, when

from orderloom.functions.money import safe_divide
from orderloom.reports.series import SalesSeries


def seller_features(items: DataFrame) -> DataFrame:
    """Return each seller's gap-filled monthly series with lag features, including next month."""
    series = SalesSeries.of(items, "seller_id")
    monthly = series.gapless(
        first=F.min("sales_month"), last=add_months(series.last, 1)
    )
    is_observed = col("sales_month") <= series.last
    by_month = Window.partitionBy("seller_id").orderBy("sales_month")
    prior = by_month.rowsBetween(-3, -1)
    return monthly.select(
        "seller_id",
        "sales_month",
        *(
            when(is_observed, col(name)).alias(name)
            for name in ("item_count", "revenue")
        ),
        *(
            F.lag("revenue", lag).over(by_month).alias(f"revenue_lag_{lag}")
            for lag in (1, 2, 12)
        ),
        safe_divide(F.sum("revenue").over(prior), count("*").over(prior)).alias(
            "mean_prior_3"
        ),
    )


def seasonal_factors(items: DataFrame) -> DataFrame:
    """Return the mean ratio of revenue to its centered 12-month moving average.

    The result has one row per category and calendar month.
    """
    by_month = Window.partitionBy("category").orderBy("sales_month")
    inner_sum = F.sum("revenue").over(by_month.rowsBetween(-5, 5))
    # The two endpoint months get half weight, and make the sum null if the window is incomplete.
    endpoint_sum = F.lag("revenue", 6).over(by_month) + lead("revenue", 6).over(
        by_month
    )
    return (
        SalesSeries.of(items, "category")
        .gapless()
        .withColumn("baseline", (2 * inner_sum + endpoint_sum).cast("double") / 24)
        .filter("baseline > 0")
        .groupBy("category", month("sales_month").alias("month_of_year"))
        .agg(
            count("*").cast("int").alias("year_count"),
            avg(safe_divide("revenue", "baseline")).alias("seasonal_factor"),
        )
    )
