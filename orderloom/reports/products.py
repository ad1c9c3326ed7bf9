"""Product reports: top products, price quantiles and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, percentile_approx

from orderloom.functions.money import sum_money, safe_divide
from orderloom.operators.cleaning import drop_missing
from orderloom.operators.pairs import count_recurring_pairs
from orderloom.operators.ranking import top_n_per_group
from orderloom.sources.scratch import checkpoint

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def top_products(items: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each category's top products by revenue, with their share of category revenue."""
    product_totals = checkpoint(
        drop_missing(items, ["product_id"])
        .groupBy("category", "product_id")
        .agg(count("*").alias("item_count"), sum_money("price").alias("revenue"))
    )
    category_totals = product_totals.groupBy("category").agg(
        F.sum("revenue").alias("category_revenue")
    )
    order_by = [desc("revenue"), "product_id"]
    ranked_products = top_n_per_group(
        product_totals, ["category"], order_by, top_n, "revenue_rank"
    )
    return ranked_products.join(category_totals, "category").select(
        "category",
        "revenue_rank",
        "product_id",
        "item_count",
        "revenue",
        safe_divide("revenue", "category_revenue").alias("revenue_share"),
    )


def price_quantiles(items: DataFrame) -> DataFrame:
    """Estimate each category's price quantiles using a small, mergeable sketch per task."""
    quantiles = {"p50_price": 0.5, "p90_price": 0.9, "p99_price": 0.99}
    estimates = percentile_approx("price", list(quantiles.values()), _QUANTILE_ACCURACY)
    return (
        drop_missing(items, ["price"])
        .groupBy("category")
        .agg(
            count("*").alias("item_count"),
            F.min("price").alias("min_price"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
            F.max("price").alias("max_price"),
        )
    )


def bought_together(items: DataFrame) -> DataFrame:
    """Return the product pairs that co-occur in at least two orders, with their lift."""
    basket_items = checkpoint(
        drop_missing(items, ["product_id"])
        .selectExpr("order_id AS basket", "product_id AS item")
        .distinct()
    )
    order_count = basket_items.agg(count_distinct("basket")).scalar()
    pairs = count_recurring_pairs(basket_items).toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b"
    )
    observed = col("pair_orders").cast("double") * order_count
    expected = col("orders_a").cast("double") * col("orders_b")
    return pairs.withColumn("lift", observed / expected)
