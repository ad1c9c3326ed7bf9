"""Predict an order's delivery time in days from features available at purchase."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayname,
    exp,
    expm1,
    greatest,
    isnull,
    least,
    lit,
    log,
    log1p,
    monthname,
    sqrt,
    struct,
    timestamp_seconds,
    to_date,
    unix_seconds,
    when,
)

from orderloom.functions.dates import days_between
from orderloom.learning.holdout import HELD_OUT_MONTHS, holdout_start
from orderloom.plans.sales import Tables
from orderloom.reports.items import sold_items, with_purchase
from orderloom.reports.service import filter_delivered_orders, with_distance
from orderloom.sources.scratch import checkpoint

_PURCHASED_AT = "order_purchase_timestamp"
_ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"
_DELIVERED_AT = "order_delivered_customer_date"
# Small enough for the normal equation solver, which needs a single pass over the training data.
_NUM_HASHED_FEATURES = 512
_MAX_PROMISED_DAYS = 365
_MIN_SPREAD = 0.01


def predict_delivery_days(
    tables: Tables, zip_points: DataFrame, held_out_months: int = HELD_OUT_MONTHS
) -> DataFrame:
    """Train on orders delivered before the holdout period and predict those purchased during it."""
    delivered = filter_delivered_orders(_build_order_features(tables, zip_points))
    cutoff = holdout_start(delivered, _PURCHASED_AT, held_out_months)
    training = delivered.filter(col(_DELIVERED_AT) < cutoff)
    return _fit_and_predict(
        training, delivered.filter(col(_PURCHASED_AT) >= cutoff)
    ).select("order_id", col("delivery_days").alias("actual_days"), "predicted_days")


def estimate_arrival_dates(
    tables: Tables, zip_points: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Estimate the remaining days and arrival date of each in-transit order.

    `as_of` defaults to the latest purchase timestamp. The estimate is the median delivery time
    conditional on the time already elapsed, assuming logistic errors in log days, so it is never
    before `as_of`. An order is `overdue` once its promised date has passed.
    """
    orders = _build_order_features(tables, zip_points)
    now = lit(as_of) if as_of else orders.agg(F.max(_PURCHASED_AT)).scalar()
    in_transit = orders.filter(
        isnull(_DELIVERED_AT) & (col("order_status") == "shipped")
    )
    predictions = _fit_and_predict(
        filter_delivered_orders(orders), in_transit
    ).withColumn("now", now)

    elapsed = days_between(_PURCHASED_AT, "now")
    loc = log1p("predicted_days")
    scale = col("spread") * math.sqrt(3) / math.pi
    elapsed_z = (log1p(greatest(elapsed, lit(0.0))) - loc) / scale
    # Compute log(1 + 2 exp(elapsed_z)) with the log-sum-exp trick to avoid overflow.
    shift = greatest(elapsed_z, lit(0.0))
    median_z = shift + log(exp(-shift) + 2 * exp(elapsed_z - shift))
    remaining = greatest(expm1(loc + scale * median_z) - elapsed, lit(0.0))
    arrival = timestamp_seconds(unix_seconds("now") + 86_400 * col("remaining_days"))
    return predictions.withColumn("remaining_days", remaining).select(
        "order_id",
        to_date("now").alias("as_of_day"),
        (elapsed + col("remaining_days")).alias("predicted_days"),
        "remaining_days",
        to_date(arrival).alias("expected_day"),
        to_date(_ESTIMATED_DELIVERY_AT).alias("promised_day"),
        (to_date(_ESTIMATED_DELIVERY_AT) < to_date("now")).alias("overdue"),
    )


def _fit_and_predict(training: DataFrame, orders: DataFrame) -> DataFrame:
    """Add `predicted_days`, clipped to the training range, or 0 if there is no training data.

    The regression is fitted on log days so that outliers such as lost parcels do not inflate
    every estimate. `spread` is the standard deviation of its residuals.
    """
    training = training.withColumn("label", log1p("delivery_days"))
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    estimate = lit(min_label or 0.0)
    rmse = _MIN_SPREAD
    if min_label != max_label:
        model = LinearRegression(regParam=0.01, solver="normal").fit(training)
        orders = model.transform(orders)
        rmse = max(model.summary.rootMeanSquaredError, rmse)
        estimate = least(greatest("prediction", estimate), lit(max_label))
    return orders.withColumns({"predicted_days": expm1(estimate), "spread": lit(rmse)})


def _build_order_features(tables: Tables, zip_points: DataFrame) -> DataFrame:
    """Build each order's `features` from its promised lead time, longest route and order date."""
    order_cols = (
        "order_id",
        "order_status",
        _PURCHASED_AT,
        _ESTIMATED_DELIVERY_AT,
        _DELIVERED_AT,
    )
    origins = sold_items(tables, ["order_id", "seller_zip_code_prefix", "seller_state"])
    destinations = with_purchase(tables["orders"], tables).select(
        *order_cols, "customer_zip_code_prefix", "customer_state"
    )
    routes = destinations.join(origins.distinct(), "order_id", "left")
    orders = (
        with_distance(routes, zip_points)
        .groupBy(*order_cols)
        .agg(F.max(struct("km", "seller_state", "customer_state")).alias("farthest"))
    )
    lead_time = days_between(_PURCHASED_AT, _ESTIMATED_DELIVERY_AT)
    lead_time = when(lead_time.between(0, _MAX_PROMISED_DAYS), log1p(lead_time))
    distance = sqrt("farthest.km")
    zero = lit(0.0)
    features = {
        "promise": coalesce(lead_time, zero),
        "has_promise": lead_time.isNotNull(),
        "distance": coalesce(distance, zero),
        "has_distance": distance.isNotNull(),
        "promise_without_distance": coalesce(when(distance.isNull(), lead_time), zero),
        "seller_state": col("farthest.seller_state"),
        "customer_state": col("farthest.customer_state"),
        "month": monthname(_PURCHASED_AT),
        "weekday": dayname(_PURCHASED_AT),
    }
    orders = checkpoint(orders.withColumns(features).select(*order_cols, *features))
    hasher = FeatureHasher(numFeatures=_NUM_HASHED_FEATURES, outputCol="features")
    return hasher.setInputCols(list(features)).transform(orders)
