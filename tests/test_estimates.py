"""Test that sketches and samples stay within their error bounds relative to exact results."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from math import sqrt

import pytest
from pyspark.sql.functions import col

from orderloom.operators.tables import TableDefinition
from orderloom.plans.queries import preview_rows
from orderloom.quality import queries as quality
from orderloom.quality.profiling import (
    estimate_table_sizes,
    find_heavy_hitters,
    sample_by_key,
)
from orderloom.reports import queries as reports
from orderloom.schema import SALES_COLUMNS
from orderloom.statements import build_statement
from tests.support import collect_sorted_rows, run_sql, make_sale, write_data_folder


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


def near(exact_count: int, abs_tolerance: int):
    return pytest.approx(exact_count, rel=0.05, abs=abs_tolerance)


def test_approx_table_sizes(spark, data_dir):
    exact = collect_sorted_rows(run_sql(data_dir, build_statement("normalize_tables")))
    assert collect_sorted_rows(quality.approx_table_sizes(spark, data_dir)) == [
        (
            name,
            row_count - null_key_count,
            near(written_count, 2 if written_count else 0),
        )
        for name, row_count, null_key_count, _, written_count in exact
    ]


def test_table_size_with_far_more_keys_than_registers(spark):
    df = spark.range(2_000_000).selectExpr("string(id div 4) AS a", "id % 2 AS b")
    table = TableDefinition("t", ("a", "b"), ("a", "b"))
    assert collect_sorted_rows(estimate_table_sizes(df, [table])) == [
        ("t", 2_000_000, near(1_000_000, 0))
    ]


def test_approx_active_customers(spark, data_dir):
    exact_sql = f"""
        WITH items AS (
            SELECT *, date_trunc('month', order_date)::DATE AS sales_month
            FROM ({build_statement("sold_items")}) WHERE customer_unique_id IS NOT NULL
        )
        SELECT DISTINCT customer_state, sales_month, count(*) OVER this_month,
            count(DISTINCT customer_unique_id) OVER this_month,
            count(DISTINCT customer_unique_id) OVER (
                PARTITION BY customer_state ORDER BY sales_month RANGE INTERVAL 11 MONTH PRECEDING
            )
        FROM items WINDOW this_month AS (PARTITION BY customer_state, sales_month)
    """
    assert collect_sorted_rows(reports.approx_active_customers(spark, data_dir)) == [
        (*group, near(monthly_count, 3), near(trailing_year_count, 3))
        for *group, monthly_count, trailing_year_count in collect_sorted_rows(
            run_sql(data_dir, exact_sql)
        )
    ]


def test_approx_price_quantiles(spark, data_dir):
    items = (
        run_sql(data_dir, build_statement("sold_items"))
        .to_pandas()
        .dropna(subset="price")
    )
    result = collect_sorted_rows(reports.approx_price_quantiles(spark, data_dir))
    assert [row[0] for row in result] == sorted(set(items.category))
    for category, count, min_price, *estimates, max_price in result:
        prices = sorted(items.price[items.category == category])
        assert (count, min_price, max_price) == (len(prices), prices[0], prices[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = [rank for rank, price in enumerate(prices, 1) if price == estimate]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_heavy_keys(spark, data_dir):
    raw = run_sql(data_dir, "FROM sales_wide")
    key_columns = "seller_id product_id customer_unique_id order_id customer_zip_code_prefix".split()
    exact = Counter(
        (name, value)
        for name in key_columns
        for value in raw[name].drop_null().to_pylist()
    )
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(quality.heavy_keys(spark, data_dir))
    }
    assert {key for key, count in exact.items() if count >= 0.01 * len(raw)} <= set(
        heavy_hitters
    )
    for key, (estimate, total) in heavy_hitters.items():
        assert total == len(raw) and exact[key] >= 0.005 * total
        assert abs(estimate - exact[key]) <= 0.005 * total


def test_heavy_hitters_with_far_more_values_than_counters(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 250 = 1 THEN 'light' ELSE string(id) END"
    df = spark.range(1_000_000).selectExpr(f"{value_expr} AS value")
    assert collect_sorted_rows(find_heavy_hitters(df, ["value"])) == [
        ("value", "heavy", pytest.approx(10_000, abs=500), 1_000_000)
    ]


def test_sampling_keeps_all_rows_of_selected_orders(spark, data_dir, tmp_path):
    counts_sql = "SELECT order_id, count(*) FROM sales_wide WHERE order_id IS NOT NULL GROUP BY ALL"
    orders = set(collect_sorted_rows(run_sql(data_dir, counts_sql)))
    sampled = collect_sorted_rows(quality.sample_orders(spark, data_dir, str(tmp_path)))
    assert set(sampled) <= orders
    assert abs(len(sampled) - 0.1 * len(orders)) <= 1.5 * sqrt(len(orders)) + 1
    assert spark.read.parquet(str(tmp_path)).columns == list(SALES_COLUMNS)


def test_key_sampling_is_independent_of_other_rows(spark):
    df = spark.range(2000).withColumn("key", col("id").cast("string"))
    subset_df = df.where("id < 500").repartition(3)
    assert collect_sorted_rows(
        sample_by_key(subset_df, "key", 0.1)
    ) == collect_sorted_rows(sample_by_key(df, "key", 0.1).where("id < 500"))
    assert collect_sorted_rows(
        sample_by_key(subset_df, "key", 0.1)
    ) != collect_sorted_rows(sample_by_key(subset_df, "key", 0.1, 5))


def test_detects_drift_from_null_to_negative_prices(spark, tmp_path):
    batch_metadata = {"batch_id": 1, "exported_at": datetime(2024, 1, 1)}
    increments = [
        make_sale(price=price, **batch_metadata)
        for price in (None, "-1", "0", "Infinity", "n/a")
    ]
    data_dir = write_data_folder(
        tmp_path, sales_wide=[make_sale(price=None)], sales_increments=increments
    )
    result = (
        quality.delivery_drift(spark, data_dir).where("column_name = 'price'").first()
    )
    assert (result.unseen_rows, result.drift) == (4, pytest.approx(0.8))
