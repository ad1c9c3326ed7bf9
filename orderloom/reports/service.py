"""Service quality reports: seller scorecards, delivery times, freight and review scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    floor,
    isnotnull,
    lit,
    when,
)

from orderloom.functions.dates import days_between
from orderloom.functions.geo import great_circle_km
from orderloom.functions.money import to_money, sum_money, safe_divide
from orderloom.functions.text import UNKNOWN
from orderloom.operators.cleaning import drop_missing
from orderloom.operators.joins import skew_aware_join
from orderloom.operators.ranking import exact_quantiles, rank_distinct_values
from orderloom.plans.sales import Tables
from orderloom.quality.places import compute_zip_coordinates
from orderloom.quality.repairs import has_valid_score
from orderloom.reports.items import sold_items, with_purchase
from orderloom.sources.scratch import checkpoint


def seller_scorecard(tables: Tables) -> DataFrame:
    """Compute sales, late carrier handover and review metrics for each seller.

    Items are aggregated per seller and order, and reviews per order, to avoid join fan-out.
    """
    is_late = col("order_delivered_carrier_date") > col("shipping_limit_date")
    seller_orders = (
        skew_aware_join(
            drop_missing(tables["order_items"], ["seller_id"]),
            tables["orders"],
            "order_id",
        )
        .groupBy("seller_id", "order_id")
        .agg(
            count("*").alias("items"),
            F.sum(to_money("price")).alias("price"),
            count(is_late).alias("handovers"),
            count_if(is_late).alias("late_handovers"),
        )
    )
    review_totals = (
        tables["order_reviews"]
        .filter(has_valid_score())
        .groupBy("order_id")
        .agg(count("*").alias("reviews"), F.sum("review_score").alias("points"))
    )
    seller_metrics = checkpoint(
        skew_aware_join(seller_orders, review_totals, "order_id")
        .groupBy("seller_id")
        .agg(
            F.sum("items").alias("item_count"),
            count("*").alias("order_count"),
            sum_money("price").alias("revenue"),
            safe_divide(F.sum("late_handovers"), F.sum("handovers")).alias(
                "late_handover_share"
            ),
            coalesce(F.sum("reviews"), lit(0)).alias("review_count"),
            safe_divide(F.sum("points"), F.sum("reviews")).alias("avg_review_score"),
        )
    )
    return skew_aware_join(
        seller_metrics, rank_distinct_values(seller_metrics, [], "revenue"), "revenue"
    ).selectExpr(
        "seller_id",
        "item_count",
        "order_count",
        "revenue",
        "1 + total - below - ties AS revenue_rank",
        "late_handover_share",
        "review_count",
        "avg_review_score",
    )


def filter_delivered_orders(orders: DataFrame) -> DataFrame:
    """Keep orders delivered at or after their purchase time and add `delivery_days`."""
    delivery_days = days_between(
        "order_purchase_timestamp", "order_delivered_customer_date"
    )
    return orders.withColumn("delivery_days", delivery_days).filter(
        "delivery_days >= 0"
    )


def delivery_by_route(tables: Tables) -> DataFrame:
    """Report delivery times and late order counts by seller state and customer state."""
    route_keys = ["seller_state", "customer_state"]
    deliveries = with_purchase(
        filter_delivered_orders(tables["orders"]), tables
    ).select(
        "order_id", "customer_state", "delivery_days", (_days_late() > 0).alias("late")
    )
    origins = sold_items(tables, ["order_id", "seller_state"]).distinct()
    route_deliveries = checkpoint(origins.join(deliveries, "order_id").drop("order_id"))
    totals = route_deliveries.groupBy(*route_keys).agg(
        count("*").alias("order_count"),
        avg("delivery_days").alias("avg_days"),
        count_if("late").alias("late_orders"),
    )
    quantiles = exact_quantiles(
        route_deliveries,
        route_keys,
        "delivery_days",
        {"median_days": 0.5, "p90_days": 0.9},
    )
    return totals.join(quantiles, route_keys).select(
        *route_keys, "order_count", "avg_days", "median_days", "p90_days", "late_orders"
    )


def with_distance(items: DataFrame, zip_points: DataFrame) -> DataFrame:
    """Add the seller-to-customer distance as `km`, null if a zip prefix has no coordinates."""
    coordinates = checkpoint(
        compute_zip_coordinates(zip_points).select("zip_code_prefix", "lat", "lng")
    )
    geocoded = items
    for party in ("seller", "customer"):
        party_coordinates = coordinates.toDF(
            *(f"{party}_{name}" for name in coordinates.columns)
        )
        geocoded = skew_aware_join(
            geocoded, party_coordinates, f"{party}_zip_code_prefix"
        )
    distance_km = great_circle_km(
        "seller_lat", "seller_lng", "customer_lat", "customer_lng"
    )
    return geocoded.select(*items.columns, distance_km.alias("km"))


def freight_by_distance(
    items: DataFrame, zip_points: DataFrame, band_km: int = 250
) -> DataFrame:
    """Aggregate freight by distance band; band -1 holds items with an unknown distance."""
    band = coalesce(floor(col("km") / band_km) * band_km, lit(-1))
    return (
        with_distance(items, zip_points)
        .groupBy(band.cast("int").alias("band_km"))
        .agg(
            count("*").alias("item_count"),
            avg("km").alias("avg_km"),
            sum_money("freight").alias("freight_total"),
            safe_divide(F.sum("freight"), count("freight")).alias("avg_freight"),
        )
    )


def review_scores_by_delay(tables: Tables) -> DataFrame:
    """Aggregate review scores by delivery delay, in bands of days past the estimated date."""
    delay = _days_late()
    band = (
        when(delay.isNull(), UNKNOWN)
        .when(delay <= 0, "on_time")
        .when(delay <= 3, "late_1_3")
        .when(delay <= 7, "late_4_7")
        .otherwise("late_8_plus")
    )
    reviews = (
        tables["order_reviews"]
        .filter(has_valid_score())
        .select(
            "order_id",
            "review_score",
            isnotnull("review_comment_message").alias("wrote"),
        )
    )
    return (
        skew_aware_join(reviews, tables["orders"], "order_id")
        .groupBy(band.alias("delay_band"))
        .agg(
            count("*").alias("review_count"),
            avg("review_score").alias("avg_score"),
            (count_if(col("review_score") <= 2) / count("*")).alias("low_share"),
            (count_if("wrote") / count("*")).alias("message_share"),
        )
    )


def _days_late() -> Column:
    return datediff("order_delivered_customer_date", "order_estimated_delivery_date")
