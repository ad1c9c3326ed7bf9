"""Report queries over the raw extract in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.sales import load_tables
from orderloom.reports import customers, products, revenue, service
from orderloom.reports.items import load_sold_items, load_sold_orders, series_columns
from orderloom.sources import datasets
from orderloom.sources.formats import store
from orderloom.sources.scratch import make_scratch_uri


def sold_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sold item with its order date, customer, category, seller and amounts."""
    return load_sold_items(spark, data_dir)


def monthly_sales_metrics(
    spark: SparkSession, data_dir: str, output_uri: str | None = None
) -> DataFrame:
    """Write and return the final metrics: monthly orders, customers, revenue and growth."""
    metrics = revenue.monthly_metrics(load_sold_orders(spark, data_dir))
    return store(metrics, output_uri or make_scratch_uri(spark, "final-metrics"))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled daily revenue by category, with moving averages and year-to-date totals."""
    return revenue.daily_trend(
        load_sold_items(spark, data_dir, series_columns("category"))
    )


def sales_by_state_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by customer state and category, with subtotals for each and a grand total."""
    columns = [
        "order_id",
        "customer_unique_id",
        "customer_state",
        "category",
        "price",
        "freight",
    ]
    return revenue.by_state_and_category(load_sold_items(spark, data_dir, columns))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly payments by type, with share of amount paid and average installments."""
    return revenue.payment_mix(
        load_tables(spark, data_dir, orders="order_purchase_timestamp")
    )


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    items = load_sold_items(spark, data_dir, ["category", "product_id", "price"])
    return products.top_products(items)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's price range with its approximate median and upper quantiles."""
    return products.price_quantiles(
        load_sold_items(spark, data_dir, ["category", "price"])
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product pairs that co-occur in multiple orders, with their lift."""
    return products.bought_together(
        load_sold_items(spark, data_dir, ["order_id", "product_id"])
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's recency, frequency and monetary value from 1 to 5."""
    return customers.rfm_scores(load_sold_orders(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly customer retention for cohorts defined by first purchase month."""
    return customers.cohort_retention(load_sold_orders(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's distinct customers per month and over the trailing twelve months."""
    return customers.active_customers(load_sold_orders(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each seller's sales, rank, late shipment rate and review scores."""
    return service.seller_scorecard(
        load_tables(spark, data_dir, order_reviews="review_score")
    )


def delivery_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery times and late orders by seller state and customer state."""
    return service.delivery_by_route(load_tables(spark, data_dir))


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report freight charges by seller-to-customer distance in 250 km buckets."""
    zip_coordinates = datasets.zip_points(spark, data_dir)
    columns = ["seller_zip_code_prefix", "customer_zip_code_prefix", "freight"]
    return service.freight_by_distance(
        load_sold_items(spark, data_dir, columns), zip_coordinates
    )


def review_scores_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review scores by delivery delay."""
    return service.review_scores_by_delay(load_tables(spark, data_dir))
