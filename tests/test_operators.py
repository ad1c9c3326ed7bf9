"""Test the ranking, run, connected component and pair operators against brute force on skewed data."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest

from orderloom.operators import components
from orderloom.operators.pairs import count_recurring_pairs
from orderloom.operators.ranking import (
    exact_quantiles,
    lower_medians,
    rank_distinct_values,
)
from orderloom.operators.runs import summarize_runs, find_value_runs
from orderloom.session import create_report_df
from orderloom.sources.scratch import checkpoint
from tests.support import collect_sorted_rows


@pytest.fixture(params=range(2))
def draw(request) -> random.Random:
    return random.Random(request.param)


def test_ranks_and_quantiles(spark, draw):
    groups = {
        "crowded": [1000 + draw.random() for _ in range(900)] + [1000.5] * 300,
        "wide": [draw.choice([-1, 1]) * 10 ** draw.uniform(-9, 200) for _ in range(200)]
        + [0.0],
        "pair": [1.0, 2.0],
        "single": [7.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_report_df(
        spark, [*rows, ("only null", None)], "name string, value double"
    )

    assert collect_sorted_rows(rank_distinct_values(df, ["name"], "value")) == sorted(
        (name, value, ties, sum(other < value for other in values), len(values))
        for name, values in groups.items()
        for value, ties in Counter(values).items()
    )
    quantiles = {"least": 0.0, "median": 0.5, "high": 0.9, "greatest": 1.0}
    assert collect_sorted_rows(exact_quantiles(df, ["name"], "value", quantiles)) == [
        (
            name,
            len(values),
            *map(pytest.approx, np.quantile(values, list(quantiles.values()))),
        )
        for name, values in sorted(groups.items())
    ]
    assert dict(lower_medians(df, ["name"], "value", "median").collect()) == {
        name: statistics.median_low(values) for name, values in groups.items()
    }


def test_runs_within_and_across_days(spark, draw):
    events = [
        (
            draw.choice(["busy"] * 20 + [*"abcdefghij", None]),
            datetime(2023, 1, 1) + timedelta(hours=6 * draw.randrange(160)),
            draw.choice(["x", "y", "y", "y", "y", "z", None]),
        )
        for _ in range(400)
    ]
    histories = defaultdict(dict)
    for key, timestamp, value in sorted(event for event in events if None not in event):
        histories[key].setdefault(timestamp, value)
    expected_runs, expected_summaries = [], []
    for key, history in histories.items():
        starts = [next(timestamps) for _, timestamps in groupby(history, history.get)]
        for run_number, (start, end) in enumerate(pairwise([*starts, None]), 1):
            expected_runs.append((key, run_number, history[start], start, end))
        expected_summaries.append(
            (key, min(history), history[max(history)], len(history), len(starts))
        )

    df = create_report_df(spark, events, "k string, t timestamp, v string")
    assert collect_sorted_rows(find_value_runs(df, "k", "t", "v")) == expected_runs
    columns = ("k", "first.t", "last.v", "time_count", "run_count")
    assert (
        collect_sorted_rows(summarize_runs(df, "k", "t", "v").select(*columns))
        == expected_summaries
    )


def test_connected_components_of_chains_stars_and_self_loops(spark, draw, monkeypatch):
    chain = draw.sample(range(1000), 1000)
    edges = [*pairwise(chain), *pairwise(range(1000, 1500))]
    edges += [(2500, node) for node in range(2000, 2500)]
    edges += [
        (draw.randrange(3000, 3400), draw.randrange(3000, 3400)) for _ in range(250)
    ]
    edges += [(5000, 5000), *edges[:20]]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))

    checkpoint_calls = []
    monkeypatch.setattr(
        components,
        "checkpoint",
        lambda df: checkpoint_calls.append(1) or checkpoint(df),
    )
    roots = components.find_component_roots(
        create_report_df(spark, [*edges, (1, None)], "a int, b int")
    )
    assert collect_sorted_rows(roots) == sorted(
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    )
    assert len(checkpoint_calls) < 30


@pytest.mark.parametrize("tile_items", [3, 128])
def test_recurring_pairs(spark, draw, tile_items):
    sizes = [70, 70, 60, 25, *(draw.randint(1, 6) for _ in range(80))]
    baskets = [sorted({0, *draw.sample(range(150), size)}) for size in sizes]
    baskets += [baskets[-1], [200, 201], [200, 201], [200], [300, 301]]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )

    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs = count_recurring_pairs(
        create_report_df(spark, rows, "basket int, item int"), tile_items
    )
    assert collect_sorted_rows(pairs) == sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count > 1
    )


def test_huge_basket_is_counted_without_exploding_all_pairs(spark):
    huge_basket = spark.range(100_000).selectExpr("-1L AS basket", "id AS item")
    two_item_baskets = spark.range(100_000).selectExpr(
        "id div 2 AS basket", "id AS item"
    )
    pairs = count_recurring_pairs(huge_basket.union(two_item_baskets))
    assert collect_sorted_rows(pairs) == [
        (item, item + 1, 2, 2, 2) for item in range(0, 100_000, 2)
    ]
