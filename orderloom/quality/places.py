"""City name standardization and geocoding by zip prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, when

from orderloom.functions.text import plain_text
from orderloom.operators.cleaning import drop_missing
from orderloom.operators.joins import skew_aware_join
from orderloom.operators.ranking import exact_quantiles
from orderloom.operators.tables import least_row
from orderloom.sources.scratch import checkpoint


def standardize_cities(customers_df: DataFrame) -> DataFrame:
    """Return each customer's normalized city name and the most frequent one in their zip prefix."""
    cities_df = customers_df.select(
        "customer_unique_id", "customer_zip_code_prefix", "customer_city"
    )
    return with_standard_city(cities_df).drop("customer_city")


def with_standard_city(customers_df: DataFrame) -> DataFrame:
    """Add `plain_city` and `standard_city` to customers."""
    zip_column = "customer_zip_code_prefix"
    normalized_df = checkpoint(
        customers_df.withColumn("plain_city", plain_text("customer_city"))
    )
    counts_df = (
        drop_missing(normalized_df, [zip_column, "plain_city"])
        .groupBy(zip_column, "plain_city")
        .count()
    )
    top_city_df = least_row(counts_df, [zip_column], ["-count"]).selectExpr(
        zip_column, "plain_city AS winner"
    )
    # Customers with no match in the join are missing either a zip prefix or a city.
    standard_city = coalesce("winner", "plain_city").alias("standard_city")
    return skew_aware_join(normalized_df, top_city_df, zip_column).select(
        *normalized_df.columns, standard_city
    )


def compute_zip_coordinates(points_df: DataFrame) -> DataFrame:
    """Return the median of each zip prefix's distinct valid points, which is robust to outliers."""
    zip_column = "zip_code_prefix"
    valid_df = (
        drop_missing(points_df, [zip_column])
        .filter("lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180")
        .select(zip_column, "lat", "lng")
        .distinct()
    )
    axes = ["lat", "lng"]
    unpivoted_df = valid_df.unpivot(zip_column, axes, "axis", "degrees")
    return (
        exact_quantiles(unpivoted_df, [zip_column, "axis"], "degrees", {"median": 0.5})
        .groupBy(zip_column)
        .agg(
            F.max("value_count").alias("point_count"),
            *(
                F.max(when(col("axis") == axis, col("median"))).alias(axis)
                for axis in axes
            ),
        )
    )


def geocode_zip_prefixes(cleaned_df: DataFrame, points_df: DataFrame) -> DataFrame:
    """Return every customer or seller zip prefix with its coordinates, or null if unknown."""
    zip_prefix = explode(array("customer_zip_code_prefix", "seller_zip_code_prefix"))
    prefixes_df = (
        cleaned_df.select(zip_prefix.alias("zip_code_prefix")).dropna().distinct()
    )
    return prefixes_df.join(
        compute_zip_coordinates(points_df), "zip_code_prefix", "left"
    ).fillna(0, "point_count")
