"""Exact co-occurrence counts for item pairs that share at least two baskets.

Enumerating all pairs is infeasible when a basket contains a large fraction of the catalogue.
Prefix filtering (Chaudhuri et al., 2006) avoids this without excluding any basket. Baskets are
ordered by size, and each item is removed from the largest basket that contains it. A pair loses at
most one shared basket, so a recurring pair still co-occurs in a smaller one. The largest basket
becomes empty, and the others keep only items that also appear in a larger basket. One lookup per
candidate pair then restores the co-occurrence that may have been removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, least, lit, struct

from orderloom.operators.joins import skew_aware_join
from orderloom.sources.scratch import checkpoint

TILE_ITEMS = 128


def count_recurring_pairs(
    basket_items: DataFrame, tile_size: int = TILE_ITEMS
) -> DataFrame:
    """Return pairs `item_a` < `item_b` with `shared_baskets`, `baskets_a` and `baskets_b` counts.

    `basket_items` must contain distinct, non-null (`basket`, `item`) rows. It is scanned three
    times, so it should be materialized.
    """
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    with_sizes = skew_aware_join(basket_items, basket_sizes, "basket", "inner")
    item_stats = checkpoint(
        with_sizes.groupBy("item")
        .agg(
            count("*").alias("baskets"),
            F.max(struct("size", "basket")).alias("largest"),
        )
        .filter("baskets > 1")
    )
    prefixes = checkpoint(
        skew_aware_join(with_sizes.filter("size > 1"), item_stats, "item", "inner")
        .filter("basket != largest.basket")
        .select("basket", "item")
    )

    pairs = _count_candidates(prefixes, tile_size)
    for side in "ab":
        side_stats = item_stats.toDF(*(f"{name}_{side}" for name in item_stats.columns))
        pairs = skew_aware_join(pairs, side_stats, f"item_{side}", "inner")

    # Only the smaller of the two items' largest baskets can hold both. Check it for the other item.
    lookups = pairs.withColumns(
        {
            "basket": least("largest_a", "largest_b")["basket"],
            "item": expr("if(largest_a <= largest_b, item_b, item_a)"),
        }
    )
    joined = skew_aware_join(
        lookups, basket_items.withColumn("restored", lit(1)), ["basket", "item"]
    )
    return joined.selectExpr(
        "item_a",
        "item_b",
        "meetings + coalesce(restored, 0) AS shared_baskets",
        "baskets_a",
        "baskets_b",
    ).filter("shared_baskets > 1")


def _count_candidates(prefixes: DataFrame, tile_size: int) -> DataFrame:
    """Count pair co-occurrences in the filtered baskets, tiling the self-join for large ones."""
    strip_counts = (
        prefixes.groupBy("basket")
        .count()
        .filter("count > 1")
        .select("basket", ceil(col("count") / tile_size).alias("strips"))
    )
    tiled = skew_aware_join(prefixes, strip_counts, "basket", "inner").selectExpr(
        "basket",
        "item",
        "pmod(xxhash64(item), strips) AS own_strip",
        "explode(sequence(0, strips - 1)) AS other_strip",
    )
    left_df = tiled.toDF("basket", "item_a", "strip_a", "strip_b")
    right_df = tiled.toDF("basket", "item_b", "strip_b", "strip_a")
    return (
        left_df.join(right_df, ["basket", "strip_a", "strip_b"])
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("meetings"))
    )
