"""Recommend the products that each customer is most likely to buy next.

A product's score for a customer is its share of all purchases, plus a bonus for every association
rule that links it to a product the customer has bought. Rules are mined from consecutive purchases,
which yields one pair per purchase rather than all pairwise combinations.

The result is exact without cross joining customers with the catalogue. The most popular products
give each customer enough candidates to establish a minimum score. A product whose share and rule
bonuses together cannot reach that score cannot be in the top N. Therefore only strong rules
generate candidates, and weak rules are looked up only for candidates that they could still move
into the top N.

There are many candidates per purchase, so they use numeric surrogate keys: one for the product, and
one for the purchase history, which is shared by all customers who made the same single purchase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    expr,
    floor,
    greatest,
    inline,
    lead,
    lit,
    log2,
    monotonically_increasing_id,
    nth_value,
    pmod,
    sqrt,
    struct,
    to_date,
    xxhash64,
)

from orderloom.learning.holdout import HELD_OUT_MONTHS, holdout_start
from orderloom.operators.cleaning import drop_missing
from orderloom.operators.joins import skew_aware_join
from orderloom.operators.ranking import top_n_per_group, with_running_total
from orderloom.sources.scratch import checkpoint, spilled

CUSTOMER = "customer_unique_id"
PRODUCT = "product_id"

_RULE_WEIGHT = 0.2
# Smoothing term in a rule's denominator, so a single co-occurrence does not get full confidence.
_SHRINKAGE_BUYERS = 5
# Shares and confidences are never smaller than 2 ** -_MAX_STRENGTH_LEVEL.
_MAX_STRENGTH_LEVEL = 64
# Long ranges of popularity ranks are generated in parallel, in chunks of this size.
_CHUNK_ROWS = 10_000
# A long history's candidates are scored in buckets, one bucket per this many purchased products.
_CHUNK_PRODUCTS = 64
# A score is the weighted mean of this sum over a history, so at least one rule must meet the bound.
_STRONG_RULE_CONDITION = (
    "level <= depth AND share + all_weight * confidence >= least_score"
)


def recommend(
    items: DataFrame, count: int = 10, held_out_months: int = HELD_OUT_MONTHS
) -> DataFrame:
    """Return the top `count` new products per customer, using sales before the holdout period."""
    sales = spilled(
        drop_missing(items, [CUSTOMER, PRODUCT])
        .select(CUSTOMER, PRODUCT, "order_date")
        .distinct()
    )
    train_sales = sales.filter(
        col("order_date") < holdout_start(sales, "order_date", held_out_months)
    )
    customer_products = spilled(
        train_sales.groupBy(CUSTOMER, PRODUCT).agg(
            F.min("order_date").alias("first_bought"), F.count("*").alias("times")
        )
    )
    catalogue = spilled(_rank_by_popularity(customer_products))
    product_index = catalogue.select(PRODUCT, "number")
    purchases = spilled(
        _use_product_index(skew_aware_join(customer_products, product_index, PRODUCT))
    )
    products = _use_product_index(catalogue)
    customers = spilled(_build_customer_histories(purchases))

    scored = _score_candidates(purchases, customers, products, count).withColumnRenamed(
        "target", "number"
    )
    top_n = top_n_per_group(
        scored, ["history"], [desc("score"), "number"], count, "offer_rank"
    )
    top_products = skew_aware_join(
        spilled(top_n.drop("score")), product_index, "number", "inner"
    ).drop("number")
    recommendations = skew_aware_join(
        customers.select(CUSTOMER, "history"), top_products, "history", "inner"
    )
    return recommendations.select(CUSTOMER, "offer_rank", PRODUCT)


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Return each product's `buyers`, `share` of all purchases, and zero-based rank (`place`).

    `number` is a surrogate key with the same sort order as the product id.
    """
    buyer_counts = purchases.groupBy(PRODUCT).agg(F.count("*").alias("buyers"))
    indexed = checkpoint(
        buyer_counts.sort(PRODUCT).withColumn("number", monotonically_increasing_id())
    )
    # Most products tie at a low buyer count, so a hash breaks ties and spreads them across tasks.
    bucket = struct(-col("buyers"), pmod(xxhash64(PRODUCT), lit(256)))
    ranked = with_running_total(indexed, [], bucket, [PRODUCT], lit(1))
    share = col("buyers") / indexed.agg(F.sum("buyers")).scalar()
    return ranked.select(
        *indexed.columns, share.alias("share"), col("below").alias("place")
    )


def _use_product_index(df: DataFrame) -> DataFrame:
    return df.drop(PRODUCT).withColumnRenamed("number", PRODUCT)


def _build_customer_histories(purchases: DataFrame) -> DataFrame:
    """Return each customer's `history` key, product count `owned` and purchase count `all_times`."""
    totals = purchases.groupBy(CUSTOMER).agg(
        F.count("*").alias("owned"),
        F.sum("times").alias("all_times"),
        F.min(PRODUCT).alias("only"),
    )
    history_key = expr("if(all_times = 1, -1 - `only`, monotonically_increasing_id())")
    return totals.withColumn("history", history_key).drop("only")


def _score_candidates(
    purchases: DataFrame, customers: DataFrame, products: DataFrame, count: int
) -> DataFrame:
    """Return the `score` of every `target` that could be in the top `count` for a `history`."""
    rules = spilled(_rules(purchases, products))
    rule_stats = rules.groupBy(PRODUCT).agg(
        collect_set("level").alias("levels"), F.min("confidence").alias("weakest")
    )
    history_items = (
        skew_aware_join(purchases, customers, CUSTOMER)
        .drop(CUSTOMER, "first_bought")
        .distinct()
    )
    history_items = spilled(
        history_items.withColumn("parts", ceil(col("owned") / _CHUNK_PRODUCTS))
    )
    histories = spilled(
        skew_aware_join(
            _with_pruning_bounds(history_items, products, count),
            rule_stats,
            PRODUCT,
            "inner",
            keys_like=history_items,
        )
    )
    ranks = _candidate_popularity_ranks(
        history_items.select("history", "owned", "parts").distinct(), count
    )
    popular_candidates = skew_aware_join(ranks, products, "place", "inner").select(
        "history", "parts", col(PRODUCT).alias("target"), "share"
    )
    all_candidates = _apply_strong_rules(histories, rules).unionByName(
        popular_candidates, allowMissingColumns=True
    )
    candidates = spilled(_prune_candidates(all_candidates, history_items, count))
    return (
        candidates.unionByName(_apply_weak_rules(histories, rules, candidates), True)
        .groupBy("history", "target")
        .agg(expr("float(max(share) + sum(bonus))").alias("score"))
    )


def _strength_level(strength: Column) -> Column:
    """Bucket a strength on a log2 scale; higher levels are weaker."""
    return floor(-log2(greatest(strength, lit(2.0**-_MAX_STRENGTH_LEVEL))))


def _with_pruning_bounds(
    history_items: DataFrame, products: DataFrame, count: int
) -> DataFrame:
    """Add each purchase's `weight`, and its history's `all_weight`, `least_score` and `depth`.

    `depth` is the weakest rule level that can move a product into the top `count`: if its share and
    confidences are all below some strength, its score is below `strength * (1 + all_weight)`.
    """
    with_cutoff_rank = history_items.withColumn("place", col("owned") + (count - 1))
    min_score = 0.999 * coalesce("share", lit(0.0))
    total_weight = _RULE_WEIGHT * sqrt("all_times")
    return skew_aware_join(
        with_cutoff_rank, products.select("place", "share"), "place"
    ).select(
        *history_items.columns,
        (_RULE_WEIGHT * col("times") / sqrt("all_times")).alias("weight"),
        total_weight.alias("all_weight"),
        min_score.alias("least_score"),
        _strength_level(min_score / (1 + total_weight)).alias("depth"),
    )


def _pair_consecutive_purchases(purchases: DataFrame) -> DataFrame:
    """Pair each purchase with the customer's `next` one, within each day and then across days."""
    with_day = purchases.withColumn("day", to_date("first_bought"))
    intraday_window = Window.partitionBy(CUSTOMER, "day").orderBy(
        "first_bought", PRODUCT
    )
    purchase = struct("first_bought", PRODUCT)
    daily_bounds = with_day.groupBy(CUSTOMER, "day").agg(
        F.min(purchase)[PRODUCT].alias("first"), F.max(purchase)[PRODUCT].alias(PRODUCT)
    )
    customer_window = Window.partitionBy(CUSTOMER).orderBy("day")
    intraday_pairs = with_day.select(
        PRODUCT, lead(PRODUCT).over(intraday_window).alias("next")
    )
    return intraday_pairs.union(
        daily_bounds.select(PRODUCT, lead("first").over(customer_window))
    ).dropna()


def _rules(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Mine rules from how often a product's buyers bought a `target` just before or after it."""
    symmetric_pairs = array(
        struct(col(PRODUCT), col("next").alias("target")),
        struct(col("next").alias(PRODUCT), col(PRODUCT).alias("target")),
    )
    pair_counts = (
        _pair_consecutive_purchases(purchases)
        .select(inline(symmetric_pairs))
        .groupBy(PRODUCT, "target")
        .count()
    )
    confidence = col("count") / (col("buyers") + _SHRINKAGE_BUYERS)
    rules = skew_aware_join(
        checkpoint(pair_counts), products.select(PRODUCT, "buyers"), PRODUCT
    ).select(PRODUCT, "target", confidence.alias("confidence"))
    targets = products.select(col(PRODUCT).alias("target"), "share")
    level = _strength_level(greatest("confidence", "share"))
    return skew_aware_join(rules, targets, "target").withColumn("level", level)


def _apply_strong_rules(histories: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each strong rule's `bonus`, and an upper bound (`doubt`) on what weak rules add."""
    history_levels = histories.withColumn(
        "level", expr("explode(filter(levels, it -> it <= depth))")
    )
    matched_rules = skew_aware_join(
        history_levels.drop("levels", "weakest"), rules, [PRODUCT, "level"], "inner"
    )
    return matched_rules.filter(_STRONG_RULE_CONDITION).selectExpr(
        "history",
        "parts",
        "target",
        "share",
        "weight * confidence AS bonus",
        "greatest(least_score - share, 0) * (all_times - times) / all_times AS doubt",
    )


def _prune_candidates(
    candidates: DataFrame, history_items: DataFrame, count: int
) -> DataFrame:
    """Aggregate candidates, dropping those already bought or unable to reach the top `count`."""
    purchased = history_items.select(
        "history", "parts", col(PRODUCT).alias("target"), "times"
    )
    partial_score = col("share") + col("bonus")
    score_window = Window.partitionBy("history", "part").orderBy(partial_score.desc())
    running_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        candidates.unionByName(purchased, allowMissingColumns=True)
        .withColumn("part", pmod(xxhash64("target"), col("parts")))
        .repartition("history", "part")
        .groupBy("history", "part", "target")
        .agg(
            F.max("share").alias("share"),
            expr("coalesce(sum(bonus), 0)").alias("bonus"),
            expr("coalesce(min(doubt), 0)").alias("doubt"),
            F.count("times").alias("bought"),
        )
        .filter("bought = 0")
        .withColumn(
            "to_beat", nth_value(partial_score, max(count, 1)).over(running_window)
        )
        .filter("share + bonus + doubt >= 0.999 * coalesce(to_beat, 0)")
        .selectExpr("history", "target", "share", "bonus", "doubt > 0 AS is_doubtful")
    )


def _apply_weak_rules(
    histories: DataFrame, rules: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the bonus of every weak rule that links a history to one of its candidates."""
    with_weak_rules = histories.filter(
        "array_max(levels) > depth OR all_weight * weakest < least_score"
    ).select("history", PRODUCT, "weight", "all_weight", "least_score", "depth")
    partially_scored = candidates.filter("is_doubtful").select("history", "target")
    rule_lookups = skew_aware_join(
        with_weak_rules, partially_scored, "history", "inner"
    )
    weak_rules = skew_aware_join(
        rule_lookups, rules, [PRODUCT, "target"], "inner"
    ).filter(f"NOT ({_STRONG_RULE_CONDITION})")
    return weak_rules.selectExpr("history", "target", "weight * confidence AS bonus")


def _candidate_popularity_ranks(histories: DataFrame, count: int) -> DataFrame:
    """Generate enough popularity ranks per history to cover `count` products not yet bought."""
    ranks_expr = (
        f"explode(sequence(start, least(start + {_CHUNK_ROWS - 1}, last))) AS place"
    )
    return (
        histories.withColumn("last", col("owned") + (count - 1))
        .withColumn("start", expr(f"explode(sequence(0, last, {_CHUNK_ROWS}))"))
        .repartition("history", "start")
        .selectExpr("history", "parts", ranks_expr)
    )
