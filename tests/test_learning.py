"""Test the models for held-out performance against baselines, data leakage, and edge cases."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise
from math import sqrt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from orderloom.forecasting.demand_model import predict_demand
from orderloom.forecasting.queries import forecast_category_model
from orderloom.learning import categories, delivery, queries, recommendations
from orderloom.plans.sales import load_tables
from orderloom.reports.items import load_sold_items
from orderloom.session import create_report_df
from orderloom.sources.datasets import zip_points
from orderloom.statements import build_statement
from tests.support import (
    assert_results_equal,
    collect_sorted_rows,
    run_sql,
    make_sale,
    task_totals,
    write_data_folder,
)


def run_statement(data_dir: str, name: str) -> pd.DataFrame:
    return run_sql(data_dir, build_statement(name)).to_pandas()


def compute_cutoff(timestamps: pd.Series) -> pd.Timestamp:
    return (timestamps.max().to_period("M") - 5).to_timestamp()


@pytest.mark.parametrize(
    "query",
    [
        forecast_category_model,
        queries.predict_delivery_days,
        queries.predict_open_deliveries,
        queries.predict_product_category,
        queries.customer_segments,
        queries.recommend_products,
    ],
)
def test_empty_input_returns_no_rows(spark, data_dirs, query):
    assert query(spark, data_dirs["empty"]).collect() == []


def test_demand_model_beats_naive_forecast(spark, data_dirs, tmp_path):
    result = forecast_category_model(
        spark, data_dirs["large"], str(tmp_path)
    ).toPandas()
    items = run_statement(data_dirs["large"], "sold_items")
    units = pd.crosstab(items.category, items.order_date.dt.to_period("M")).to_numpy()
    monthly = result.pivot(index="category", columns="sales_month")
    actual = monthly["actual_units"].to_numpy()
    predicted = monthly["predicted_units"].to_numpy()

    assert (actual[:, :6] == units[:, -6:]).all() and np.isnan(actual[:, 6]).all()
    naive_error = np.abs(units[:, -7:-1] - units[:, -6:]).sum()
    assert np.abs(predicted[:, :6] - units[:, -6:]).sum() < 0.7 * naive_error
    assert spark.read.parquet(str(tmp_path)).count() == len(units)


def test_demand_model_does_not_leak_target_or_future_months(spark, data_dirs):
    items = load_sold_items(spark, data_dirs["awkward"])
    is_modified = col("order_date") >= "2023-01-01"
    modified = items.withColumn(
        "category", when(is_modified, "new").otherwise(items.category)
    )
    unaffected = "sales_month <= '2023-01-01' AND category != 'new'"
    before = predict_demand(items)
    after = predict_demand(modified)
    assert_results_equal(
        *(df.where(unaffected).drop("actual_units") for df in (before, after))
    )
    new_category = after.where("category = 'new' AND sales_month <= '2023-01-01'")
    assert {row.predicted_units for row in new_category.collect()} == {0.0}


def test_demand_model_with_one_month_of_history(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, sales_wide=[make_sale("o1"), make_sale("o2")]
    )
    rows = collect_sorted_rows(forecast_category_model(spark, data_dir))
    assert [row[2] for row in rows] == [0, 0, 0, 0, 0, 2, None]
    assert [row[3] for row in rows] == pytest.approx([0, 0, 0, 0, 0, 0, 2])


@pytest.mark.parametrize("folder", ["large", "sample", "awkward"])
def test_delivery_model_beats_median_baseline(spark, data_dirs, folder):
    result = queries.predict_delivery_days(spark, data_dirs[folder]).toPandas()
    orders = run_statement(data_dirs[folder], "table_orders")
    purchased_at = orders.order_purchase_timestamp
    delivered_at = orders.order_delivered_customer_date
    days = (delivered_at - purchased_at).dt.total_seconds() / 86_400
    cutoff = compute_cutoff(purchased_at[days >= 0])
    train_days = days[(days >= 0) & (delivered_at < cutoff)]

    assert sorted(result.order_id) == sorted(
        orders.order_id[(days >= 0) & (purchased_at >= cutoff)]
    )
    assert result.predicted_days.between(0, train_days.max() + 1e-9).all()
    if folder != "awkward":
        mae = (result.predicted_days - result.actual_days).abs().mean()
        assert mae <= 0.8 * (train_days.median() - result.actual_days).abs().mean()


def test_delivery_model_does_not_leak_post_purchase_data(spark, data_dirs):
    tables = dict(load_tables(spark, data_dirs["sample"]))
    held_out = "order_purchase_timestamp >= '2023-07-01'"
    delayed_columns = {
        name: expr(
            f"if({held_out} AND {name} >= order_purchase_timestamp, now(), {name})"
        )
        for name in ("order_delivered_carrier_date", "order_delivered_customer_date")
    }
    delayed_tables = {**tables, "orders": tables["orders"].withColumns(delayed_columns)}
    points = zip_points(spark, data_dirs["sample"])
    results = [
        delivery.predict_delivery_days(inputs, points)
        for inputs in (tables, delayed_tables)
    ]
    assert_results_equal(*(result.drop("actual_days") for result in results))


def test_open_order_estimates_match_route_history(spark, tmp_path):
    purchased_at = datetime.fromisoformat(make_sale()["order_purchase_timestamp"])
    rows = []
    for state, days in (("far", 12), ("near", 3)):
        customer = {
            "customer_id": state,
            "customer_unique_id": state,
            "customer_state": state,
        }
        delivered = {
            "order_delivered_customer_date": purchased_at
            + timedelta(days=days, hours=9)
        }
        rows += [make_sale(f"{state}{i}", **customer, **delivered) for i in range(20)]
        rows.append(make_sale(state, order_status="shipped", **customer))
    result = queries.predict_open_deliveries(
        spark, write_data_folder(tmp_path, sales_wide=rows)
    )
    assert collect_sorted_rows(result.select("order_id", "expected_day")) == [
        ("far", purchased_at.date() + timedelta(days=12)),
        ("near", purchased_at.date() + timedelta(days=3)),
    ]


@pytest.mark.parametrize("as_of", [None, datetime(2030, 1, 1)])
def test_open_order_estimates_are_never_in_the_past(spark, data_dirs, as_of):
    inputs = (load(spark, data_dirs["sample"]) for load in (load_tables, zip_points))
    orders = delivery.estimate_arrival_dates(*inputs, as_of).dropna().collect()
    assert all(order.expected_day >= order.as_of_day for order in orders)
    assert all(0 < order.remaining_days <= order.predicted_days for order in orders)
    assert all(
        order.overdue == (order.promised_day < order.as_of_day) for order in orders
    )
    assert {order.overdue for order in orders} == {True, as_of is not None}


@pytest.mark.parametrize("folder", ["large", "sample", "awkward"])
def test_category_model_beats_majority_class_baseline(spark, data_dirs, folder):
    result = queries.predict_product_category(spark, data_dirs[folder]).toPandas()
    labeled = result.dropna(subset="known_category")
    products = run_statement(data_dirs[folder], "table_products")
    assert sorted(result.product_id) == sorted(products.product_id)
    assert result.predicted_category.isin(labeled.known_category).all()
    if folder != "awkward":
        baseline_accuracy = labeled.known_category.value_counts(normalize=True).max()
        assert (
            labeled.known_category == labeled.predicted_category
        ).mean() >= 3 * baseline_accuracy


def test_category_model_does_not_leak_target_label(spark, data_dirs):
    tables = dict(load_tables(spark, data_dirs["awkward"]))
    new_label = expr(
        "if(product_id = 'id9', 'only this product', product_category_name)"
    )
    relabeled = tables["products"].withColumn("product_category_name", new_label)
    modified_tables = tables | {"products": relabeled}
    results = [
        categories.suggest_categories(inputs) for inputs in (tables, modified_tables)
    ]
    assert_results_equal(
        *(
            result.where("product_id = 'id9'").drop("known_category")
            for result in results
        )
    )


def test_sole_labeled_product_gets_no_prediction(spark, tmp_path):
    rows = [
        make_sale("o1", product_id="p1", product_category_name="toys"),
        make_sale("o2", product_id="p2"),
    ]
    result = queries.predict_product_category(
        spark, write_data_folder(tmp_path, sales_wide=rows)
    )
    assert collect_sorted_rows(result) == [("p1", "toys", None), ("p2", None, "toys")]


@pytest.mark.parametrize("folder", ["large", "sample", "awkward"])
def test_customer_segments_form_compact_clusters(spark, data_dirs, folder):
    segments = queries.customer_segments(spark, data_dirs[folder]).toArrow()
    feature_cols = ["recency_days", "order_count", "revenue"]
    rfm = run_sql(data_dirs[folder], build_statement("customer_rfm"))
    assert_results_equal(
        segments.drop("segment_no"), rfm.select(["customer_unique_id", *feature_cols])
    )

    result = segments.to_pandas()
    features = np.log1p(result[feature_cols].astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(result.segment_no).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(features)), result.segment_no - 1
    ]
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert assigned_sq_distances.sum() <= 0.45 * (features.to_numpy() ** 2).sum()
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.97


@pytest.mark.parametrize("folder", ["large", "awkward"])
def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, data_dirs, folder
):
    recs_by_customer = defaultdict(list)
    for customer, rank, product in collect_sorted_rows(
        queries.recommend_products(spark, data_dirs[folder])
    ):
        recs_by_customer[customer].append(product)
        assert rank == len(recs_by_customer[customer])
    items = run_statement(data_dirs[folder], "sold_items")
    items = items.dropna(subset=["customer_unique_id", "product_id"])
    is_train = items.order_date < compute_cutoff(items.order_date)
    purchased, held_out = (
        split.groupby("customer_unique_id").product_id.agg(set)
        for split in (items[is_train], items[~is_train])
    )
    buyer_counts = Counter(product for products in purchased for product in products)

    for customer, products in purchased.items():
        recs = recs_by_customer[customer]
        assert len(recs) == len(set(recs)) == min(10, len(buyer_counts) - len(products))
        assert all(
            product in buyer_counts and product not in products for product in recs
        )
    assert set(recs_by_customer) == set(purchased.index)
    if folder == "large":
        best_sellers = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )
        hits = baseline_hits = 0
        for customer in purchased.index.intersection(held_out.index):
            baseline = [
                product
                for product in best_sellers[:500]
                if product not in purchased[customer]
            ][:10]
            hits += not held_out[customer].isdisjoint(recs_by_customer[customer])
            baseline_hits += not held_out[customer].isdisjoint(baseline)
        assert hits > 1.2 * baseline_hits


def make_sales_with_best_sellers(spark):
    """Generate purchases, several per day, whose best sellers have many weak association rules."""
    rng = random.Random(1)
    start = datetime(2023, 1, 1)
    rows = [
        (
            f"c{customer}",
            start + timedelta(hours=9 * step),
            f"p{int(rng.paretovariate(0.6))}",
        )
        for customer in range(600)
        for step in range(300 if customer == 0 else rng.randint(1, 5))
    ]
    schema = "customer_unique_id string, order_date timestamp, product_id string"
    return create_report_df(spark, rows, schema)


@pytest.mark.parametrize("folder", ["awkward", None], ids=["awkward", "best_sellers"])
def test_recommendations_match_brute_force_scoring(spark, data_dirs, folder):
    items = (
        load_sold_items(spark, data_dirs[folder])
        if folder
        else make_sales_with_best_sellers(spark)
    )
    recs = collect_sorted_rows(
        recommendations.recommend(items, count=4, held_out_months=0)
    )
    sales = (
        items.select("customer_unique_id", "order_date", "product_id")
        .dropna()
        .distinct()
    )
    histories = defaultdict(Counter)
    for customer, _, product in collect_sorted_rows(sales):
        histories[customer][product] += 1
    buyer_counts = Counter(
        product for history in histories.values() for product in history
    )
    pair_counts = Counter(
        frozenset(pair) for history in histories.values() for pair in pairwise(history)
    )

    def score(history: Counter, target: str) -> float:
        affinity = sum(
            purchase_count
            * pair_counts[frozenset((product, target))]
            / (buyer_counts[product] + 5)
            for product, purchase_count in history.items()
        )
        return buyer_counts[target] / buyer_counts.total() + 0.2 * affinity / sqrt(
            history.total()
        )

    for customer, rank, product in recs:
        history = histories[customer]
        scores = sorted(
            score(history, candidate)
            for candidate in buyer_counts
            if candidate not in history
        )
        assert score(history, product) == pytest.approx(scores[-rank])


def test_best_seller_rules_are_not_shuffled_per_customer(spark):
    first_day = datetime(2023, 1, 1)
    second_day = datetime(2023, 1, 2)
    num_customers = 3000
    rows = [(f"c{i}", first_day, "best") for i in range(num_customers)]
    rows += [(f"c{i}", second_day, f"p{i:02}") for i in range(50)]
    schema = "customer_unique_id string, order_date timestamp, product_id string"
    items = create_report_df(spark, rows, schema)
    with task_totals(spark) as metrics:
        recs = collect_sorted_rows(recommendations.recommend(items, held_out_months=0))
    assert (
        len(recs) == 10 * num_customers
        and metrics["rows_shuffled"] < 30 * num_customers
    )
    assert recs[-10:] == [("c999", i + 1, f"p{i:02}") for i in range(10)]
