"""Validate normalization by rejoining the stored tables and comparing with the cleaned rows."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    bit_or,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    try_multiply,
    when,
    xxhash64,
)

from orderloom.operators.cleaning import CleaningRules, clean
from orderloom.operators.joins import broadcast_if_small, skew_aware_join
from orderloom.operators.tables import union_by_name
from orderloom.plans.sales import (
    SALES_RULES,
    TABLE_COLUMNS,
    Tables,
    restore_source_column_names,
)
from orderloom.plans.stored_rules import resolve_rules
from orderloom.reports.items import with_customer
from orderloom.session import run_concurrently
from orderloom.sources.scratch import spilled
from orderloom.sources.table_set import read_table_set

_ORDER_KEY = "order_id"
_COLUMN_BITS = {name: 1 << index for index, name in enumerate(TABLE_COLUMNS)}
_CLEANED, _REBUILT = 1, 2
_ORDER_TABLES = ("orders", "order_items", "order_payments", "order_reviews")
# Orders whose cleaned plus stored row count exceeds this are compared across multiple tasks.
_MAX_COLLECTED_ROWS = 2000


def build_wide_row_inputs(tables: Tables) -> list[DataFrame]:
    """Return the orders, items, payments and reviews that join on order ID to form the wide rows.

    Each input has at least one row per order; missing orders are padded with nulls.
    """
    orders, (enriched_orders, *detail_dfs) = tables["orders"], _join_dimensions(tables)
    matched_dfs = (
        skew_aware_join(df, orders.select(_ORDER_KEY), _ORDER_KEY, "left_semi")
        for df in detail_dfs
    )
    return [enriched_orders, *(_pad_missing_orders(df, orders) for df in matched_dfs)]


def rebuild_wide_rows(tables: Tables) -> DataFrame:
    """Return the cross product of each order's items, payments and reviews, with all 40 columns."""
    orders, items, *other_dfs = build_wide_row_inputs(tables)
    wide_df = reduce(
        lambda acc, df: skew_aware_join(acc, df, _ORDER_KEY),
        [orders, *other_dfs],
        items,
    )
    return wide_df.select(*TABLE_COLUMNS)


def reconcile(
    cleaned_df: DataFrame, tables: Tables, rules: CleaningRules = SALES_RULES
) -> DataFrame:
    """List the orders whose distinct cleaned rows differ from the output of `rebuild_wide_rows`.

    The cross product is never materialized, since for a bulk order it is far larger than its
    inputs. Its size is the product of the input row counts, and it contains a row if each input
    contains the matching projection of that row. Both sides are shuffled once, by order ID. Only
    orders too large for a single task are compared using joins.
    """
    source_df = restore_source_column_names(cleaned_df, rules).select(*TABLE_COLUMNS)
    order_hash = xxhash64(col(_ORDER_KEY).cast("string")).alias("order_hash")
    hashes = union_by_name(
        df.select(order_hash)
        for df in [source_df, *(tables[name] for name in _ORDER_TABLES)]
    )
    row_counts = hashes.groupBy("order_hash").count()
    large_orders = broadcast_if_small(
        row_counts.filter(col("count") > _MAX_COLLECTED_ROWS).drop("count")
    )

    def filter_inputs(how: str) -> tuple[DataFrame, Tables]:
        def filter_orders(df: DataFrame) -> DataFrame:
            return skew_aware_join(
                df.select("*", order_hash), large_orders, "order_hash", how
            ).drop("order_hash")

        return filter_orders(source_df), {
            **tables,
            **{name: filter_orders(tables[name]) for name in _ORDER_TABLES},
        }

    if large_orders.isEmpty():
        comparison_df = _compare_by_collect(source_df, tables)
    else:
        comparison_df = _compare_by_collect(*filter_inputs("left_anti"))
        comparison_df = comparison_df.unionByName(
            _compare_by_joins(*filter_inputs("left_semi"))
        )
    mismatched_columns = [
        when(col("bits").bitwiseAND(bit) != 0, rules.renames.get(name, name))
        for name, bit in _COLUMN_BITS.items()
    ]
    return comparison_df.select(
        _ORDER_KEY,
        "cleaned_rows",
        "rebuilt_rows",
        (col("cleaned_rows") - col("common")).alias("lost_rows"),
        (col("rebuilt_rows") - col("common")).alias("invented_rows"),
        concat_ws(",", *mismatched_columns).alias("differing_columns"),
    ).filter("lost_rows > 0 OR NOT invented_rows <=> 0")


def reconcile_stored(spark: SparkSession, raw_df: DataFrame, root: str) -> DataFrame:
    """Reconcile a raw extract with the table set at `root`, using the rules it was built with.

    The table set must include the link table.
    """
    rules = resolve_rules(spark, root)
    return reconcile(clean(raw_df, rules), read_table_set(spark, root), rules)


def _join_dimensions(tables: Tables) -> list[DataFrame]:
    """Return orders (with customer), items (with product and seller), payments and reviews."""
    items = tables["order_items"]
    enriched_items = skew_aware_join(items, tables["products"], "product_id")
    enriched_items = skew_aware_join(
        enriched_items, tables["sellers"], "seller_id", keys_like=items
    )
    orders = with_customer(tables["orders"], tables)
    return [orders, enriched_items, tables["order_payments"], tables["order_reviews"]]


def _compare_by_collect(source_df: DataFrame, tables: Tables) -> DataFrame:
    """Compare both sides by collecting each order's rows into arrays.

    For each order, return the row count of each side, the number of matching rows (`common`) and
    a bitmask of mismatched columns (`bits`).
    """
    inputs = {f"part_{index}": df for index, df in enumerate(_join_dimensions(tables))}
    columns = {label: df.drop(_ORDER_KEY).columns for label, df in inputs.items()}
    projections = {
        label: struct(
            *(_normalize_for_comparison(name).alias(name) for name in names)
        ).alias(label)
        for label, names in columns.items()
    }
    combined_df = source_df.select(
        _ORDER_KEY, struct(*projections.values()).alias("cleaned")
    )
    for label, df in inputs.items():
        combined_df = combined_df.unionByName(
            df.select(_ORDER_KEY, projections[label]), allowMissingColumns=True
        )

    def collect_input(label: str) -> Column:
        fields = combined_df.schema[label].dataType
        null_row = struct(
            *(lit(None).cast(field.dataType).alias(field.name) for field in fields)
        )
        input_rows = when(count(label) > 0, collect_list(label)).otherwise(
            array(null_row)
        )
        return when(count("part_0") > 0, input_rows).otherwise(array()).alias(label)

    def is_in_all_inputs(row: Column) -> Column:
        return reduce(and_, (array_contains(label, row[label]) for label in inputs))

    def get_mismatch_bit(label: str, name: str) -> Column:
        expected = col("cleaned")[label][name]
        actual = col(label)[name]
        diff_count = size(array_except(expected, actual)) + size(
            array_except(actual, expected)
        )
        return (
            when(expected == actual, 0)
            .when(diff_count > 0, _COLUMN_BITS[name])
            .otherwise(0)
        )

    distinct_rows = array_distinct(collect_list("cleaned")).alias("cleaned")
    grouped_df = (
        combined_df.repartition(_ORDER_KEY)
        .groupBy(_ORDER_KEY)
        .agg(distinct_rows, *map(collect_input, inputs))
    )
    mismatch_mask = sum(
        get_mismatch_bit(label, name).cast("long")
        for label in inputs
        for name in columns[label]
    )
    return grouped_df.select(
        _ORDER_KEY,
        size("cleaned").cast("long").alias("cleaned_rows"),
        reduce(try_multiply, (size(label).cast("long") for label in inputs)).alias(
            "rebuilt_rows"
        ),
        size(F.filter("cleaned", is_in_all_inputs)).alias("common"),
        when(isnotnull(_ORDER_KEY), mismatch_mask).alias("bits"),
    )


def _compare_by_joins(source_df: DataFrame, tables: Tables) -> DataFrame:
    """Return the same result as `_compare_by_collect` without collecting an order in one task."""
    all_dfs = [source_df.distinct(), *build_wide_row_inputs(tables)]
    source_df, *inputs = run_concurrently(source_df.sparkSession, spilled, all_dfs)

    matched_df = source_df
    for input_df in inputs:
        # Join on a struct so that null and NaN fields compare equal.
        join_key = struct(*input_df.columns).alias("share")
        remaining_columns = [
            name
            for name in matched_df.columns
            if name == _ORDER_KEY or name not in input_df.columns
        ]
        left_df = matched_df.select(join_key, *remaining_columns)
        right_df = input_df.select(join_key)
        matched_df = skew_aware_join(
            left_df, right_df, "share", "left_semi", source_df.select(join_key)
        ).drop("share")

    labeled_dfs = {"cleaned_rows": source_df, "common": matched_df} | {
        f"part_{i}": df for i, df in enumerate(inputs)
    }
    tagged_df = union_by_name(
        df.select(_ORDER_KEY, lit(name).alias("side"))
        for name, df in labeled_dfs.items()
    )
    counts = tagged_df.groupBy(_ORDER_KEY).agg(
        *(count_if(tagged_df.side == name).alias(name) for name in labeled_dfs)
    )
    rebuilt_count = reduce(try_multiply, (f"part_{i}" for i in range(len(inputs))))
    return counts.join(
        _find_mismatched_columns(source_df, inputs), _ORDER_KEY, "left"
    ).select(
        _ORDER_KEY,
        "cleaned_rows",
        rebuilt_count.alias("rebuilt_rows"),
        "common",
        "bits",
    )


def _normalize_for_comparison(name: str) -> Column:
    # Adding zero turns -0.0 into 0.0.
    return col(name) + 0.0 if TABLE_COLUMNS[name] == "double" else col(name)


def _pad_missing_orders(df: DataFrame, orders: DataFrame) -> DataFrame:
    missing_orders = orders.select(_ORDER_KEY).join(
        df.select(_ORDER_KEY).distinct(), _ORDER_KEY, "left_anti"
    )
    return df.unionByName(missing_orders, allowMissingColumns=True)


def _find_mismatched_columns(
    source_df: DataFrame, inputs: list[DataFrame]
) -> DataFrame:
    """Return a per-order bitmask (`bits`) of the columns with a value found on only one side."""

    def build_entry(name: str) -> Column:
        bit = lit(_COLUMN_BITS[name]).cast("long")
        return struct(
            bit.alias("bit"),
            _normalize_for_comparison(name).cast("string").alias("value"),
        )

    def unpivot(df: DataFrame, side: int) -> DataFrame:
        entries = array(
            *(build_entry(name) for name in df.columns if name != _ORDER_KEY)
        )
        return df.select(_ORDER_KEY, inline(entries), lit(side).alias("side"))

    return (
        union_by_name(
            [unpivot(source_df, _CLEANED), *(unpivot(df, _REBUILT) for df in inputs)]
        )
        .groupBy(_ORDER_KEY, "bit", "value")
        .agg(bit_or("side").alias("sides"))
        .filter(col("sides") != _CLEANED + _REBUILT)
        .groupBy(_ORDER_KEY)
        .agg(bit_or("bit").alias("bits"))
    )
