"""Queries that train and apply the models on a data directory's raw extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.learning import categories, delivery, recommendations, segments
from orderloom.plans.sales import load_tables
from orderloom.reports.customers import customer_activity
from orderloom.reports.items import load_sold_items, load_sold_orders
from orderloom.sources.datasets import zip_points


def predict_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual delivery times for orders from the last six months."""
    return delivery.predict_delivery_days(
        load_tables(spark, data_dir), zip_points(spark, data_dir)
    )


def predict_open_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected and promised dates of in-transit orders, as of the latest purchase."""
    return delivery.estimate_arrival_dates(
        load_tables(spark, data_dir), zip_points(spark, data_dir)
    )


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and known category of each product."""
    return categories.suggest_categories(load_tables(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five recency, frequency and monetary value (RFM) segments."""
    return segments.segment_customers(
        customer_activity(load_sold_orders(spark, data_dir))
    )


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer, holding out the last six months from training."""
    columns = ["customer_unique_id", "product_id", "order_date"]
    return recommendations.recommend(load_sold_items(spark, data_dir, columns))
