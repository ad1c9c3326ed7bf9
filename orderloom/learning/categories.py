"""Predict each product's category from its weight, volume, price and co-purchases.

The model is naive Bayes, with a prior weighted towards categories bought in the same orders. Both
the prior and the likelihood are count tables. Subtracting a product's own contribution gives the
exact leave-one-out model, so every known category also serves as a held-out label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    log,
    log1p,
)

from orderloom.functions.money import to_money
from orderloom.operators.joins import skew_aware_join
from orderloom.operators.tables import least_row
from orderloom.plans.sales import Tables
from orderloom.sources.scratch import checkpoint

# Pseudo-count of products added to each category, with the catalog-wide feature distribution.
_SMOOTHING = 100.0
_BINS_PER_DOUBLING = 2
_NUMERIC_FEATURES = {
    "weight": "product_weight_g",
    "volume": "double(product_length_cm) * product_height_cm * product_width_cm",
    "price": "price",
}


def suggest_categories(tables: Tables) -> DataFrame:
    """Return each product's known category and its leave-one-out prediction."""
    avg_price = avg(to_money("price")).alias("price")
    sales = checkpoint(
        tables["order_items"].groupBy("order_id", "product_id").agg(avg_price)
    )
    products = checkpoint(_with_binned_features(tables["products"], sales))
    product_count = products.agg(count("*")).scalar()

    prior = col("others") / product_count + coalesce("votes", lit(0.0))
    # Cast to single precision to drop floating-point noise that depends on summation order.
    score = (log(prior) + col("fit")).cast("float")
    scores = (
        _compute_log_likelihoods(products, product_count)
        .join(
            _compute_copurchase_votes(sales, products),
            ["product_id", "category"],
            "left",
        )
        .select("product_id", "category", score.alias("score"))
    )
    predictions = least_row(scores, ["product_id"], ["-score"])
    return products.join(predictions, "product_id", "left").select(
        "product_id", "known_category", col("category").alias("predicted_category")
    )


def _with_binned_features(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Log-bin the numeric features. The constant feature `any` ensures every category is scored."""
    bins = [
        expr(f"concat('{name} ', floor({_BINS_PER_DOUBLING} * log2({expression})))")
        for name, expression in _NUMERIC_FEATURES.items()
    ]
    prices = sales.groupBy("product_id").agg(avg("price").alias("price"))
    return products.join(prices, "product_id", "left").select(
        "product_id",
        col("product_category_name").alias("known_category"),
        array_compact(array(lit("any"), *bins)).alias("traits"),
    )


def _self_contribution() -> Column:
    """Return a product's own contribution (0 or 1) to a category count."""
    return col("category").eqNullSafe(col("known_category")).cast("int")


def _compute_log_likelihoods(products: DataFrame, product_count: Column) -> DataFrame:
    """Return leave-one-out size (`others`) and log-likelihood (`fit`) per product and category."""
    features = products.selectExpr(
        "product_id",
        "known_category",
        "size(traits) AS described",
        "explode(traits) AS trait",
    )
    counts = checkpoint(
        features.groupBy("trait", col("known_category").alias("category")).count()
    )
    feature_totals = counts.groupBy("trait").agg(F.sum("count").alias("holders"))
    labeled = counts.filter(isnotnull("category"))
    category_sizes = labeled.filter("trait = 'any'").selectExpr(
        "category", "count AS members"
    )
    model = labeled.join(feature_totals, "trait").join(category_sizes, "category")

    # Divide smoothed counts by the pseudo-count so that zero counts contribute 0 and need no row.
    evidence = log1p(
        (col("count") - _self_contribution())
        / (_SMOOTHING * col("holders") / product_count)
    )
    leave_one_out_size = col("members") - _self_contribution()
    return (
        skew_aware_join(features, model, "trait", "inner")
        .withColumns({"others": leave_one_out_size, "evidence": evidence})
        .filter("others > 0")
        .groupBy("product_id", "category")
        .agg(
            F.max("others").alias("others"),
            expr(f"sum(evidence) - max(described * ln(others + {_SMOOTHING}))").alias(
                "fit"
            ),
        )
    )


def _compute_copurchase_votes(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sum each category's share of a product's orders, excluding the product's own contribution."""
    items = skew_aware_join(sales, products, "product_id", "inner")
    counts = items.groupBy("order_id", col("known_category").alias("category")).count()
    order_size = F.sum("count").over(Window.partitionBy("order_id"))
    return (
        skew_aware_join(
            items, counts.withColumn("order_size", order_size), "order_id", "inner"
        )
        .groupBy("product_id", "category")
        .agg(
            F.sum((col("count") - _self_contribution()) / col("order_size")).alias(
                "votes"
            )
        )
    )
