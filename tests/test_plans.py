"""Test job scalability: predicate pushdown, shuffle counts, skew handling, and single-pass reads."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, sequence, spark_partition_id

from orderloom.catalog import discover_queries
from orderloom.operators.cleaning import clean
from orderloom.operators.joins import broadcast_if_small, skew_aware_join
from orderloom.operators.ranking import top_n_per_group
from orderloom.operators.tables import least_row
from orderloom.plans import etl
from orderloom.plans.cleaned_store import write_cleaned
from orderloom.plans.sales import (
    LINKED_TABLES,
    SALES_RULES,
    SplitTables,
    load_cleaned,
    load_tables,
)
from orderloom.reports.items import load_sold_items, sold_items
from orderloom.session import settings
from orderloom.sources.csv_extract import read_as_text
from orderloom.sources.files import Location
from orderloom.sources.scratch import checkpoint
from orderloom.sources.table_set import write_table_set
from tests.support import (
    assert_results_equal,
    create_df,
    make_sale,
    task_totals,
    write_data_folder,
    write_extract,
)

# Thresholds at which a few hundred thousand rows behave like a large table.
LARGE_TABLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 64,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return capture_plan


def largest_task_share(df: DataFrame) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("table", LINKED_TABLES, ids=lambda table: table.name)
def test_table_plan_prunes_scan_and_aggregates_before_single_shuffle(
    spark, data_dirs, plan_of, table
):
    df = load_tables(spark, data_dirs["sample"])[table.name]
    after_shuffle, before_shuffle = plan_of(df).split("Exchange")
    assert (
        "Aggregate" in before_shuffle and "Python" not in after_shuffle + before_shuffle
    )

    formatted_plan = plan_of(df, "formatted")
    pushed_filters = re.search(r"PushedFilters: (.*)", formatted_plan)[1]
    assert (
        "IsNotNull(order_id)" in pushed_filters
        and "In(order_status, [delivered,shipped])" in pushed_filters
    )
    scanned_columns = re.findall(
        r"(\w+):\w", re.search(r"ReadSchema: (.*)", formatted_plan)[1]
    )
    filter_columns = {
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "price",
    }
    assert set(scanned_columns) == filter_columns | set(table.columns)


def test_report_builds_only_required_tables(spark, data_dirs, plan_of):
    items = load_sold_items(spark, data_dirs["sample"])
    assert plan_of(items).count("FileScan") == 6
    assert plan_of(items.select("category", "price")).count("FileScan") == 2


@pytest.mark.parametrize(
    "name", ["sold_items", "missing_links", "key_conflicts", "table_counts"]
)
def test_report_scans_raw_extract_once(spark, tmp_path, name):
    data_dir = write_data_folder(
        tmp_path, sales_wide=[make_sale(price=f"{n}") for n in range(1000)]
    )
    with task_totals(spark) as metrics:
        report = discover_queries()[name](spark, data_dir)
    (tmp_path / "sales_wide.parquet").write_text("gone")
    assert metrics["rows_read"] == 1000 and report.collect()


# Above 2,000 partitions, adaptive query execution no longer detects the skewed partition.
@pytest.mark.parametrize("partitions", [64, 2001])
def test_skew_aware_join_distributes_hot_key_across_tasks(spark, partitions):
    facts = spark.range(300_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "id"
    )
    lookup = least_row(facts.toDF("k", "first_id"), ["k"])
    with settings(
        spark, LARGE_TABLE_CONFIG | {"spark.sql.shuffle.partitions": partitions}
    ):
        plain_df = facts.join(lookup, "k", "left")
        skew_aware_df = skew_aware_join(facts, lookup, "k")
        assert largest_task_share(checkpoint(plain_df)) > 0.33
        assert largest_task_share(checkpoint(skew_aware_df)) < 0.05


def test_skew_aware_join_distributes_single_partition_rows_differing_only_in_nested_fields(
    spark,
):
    columns = (
        "if(id % 3 = 0, 0, id) AS k",
        "struct(id) AS nested",
        "map(id, id) AS pairs",
    )
    facts = spark.range(60_000, numPartitions=1).selectExpr(*columns)
    with settings(spark, LARGE_TABLE_CONFIG):
        joined = checkpoint(
            skew_aware_join(facts, spark.range(60_000).selectExpr("id AS k", "id"), "k")
        )
        assert joined.count() == 60_000 and largest_task_share(joined) < 0.1


def test_sold_items_distributes_hot_seller_key_across_tasks(spark):
    row_number = explode(sequence(lit(1), lit(60_000)))
    ids = {
        "order_id": expr("string(n)"),
        "seller_id": expr("string(if(n % 3 = 0, 0, n))"),
    }
    raw_df = (
        create_df(spark, [make_sale()]).withColumn("n", row_number).withColumns(ids)
    )
    tables = {
        name: checkpoint(df)
        for name, df in SplitTables(clean(raw_df, SALES_RULES)).items()
    }
    no_aqe_skew_config = LARGE_TABLE_CONFIG | {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 10**6
    }
    with settings(spark, no_aqe_skew_config), task_totals(spark) as metrics:
        assert checkpoint(sold_items(tables)).count() == 60_000
    assert 0 < metrics["largest_task_rows"] < 0.1 * 60_000


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_aware_join_with_hot_keys_matches_plain_join(spark, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN 7777 WHEN 2 THEN id END AS k"
    facts = spark.range(6000).selectExpr(
        "id AS _part", key_expr, "map(1, 2) AS unhashable"
    )
    lookup = spark.range(100).selectExpr("nullif(id % 50, 0) AS k", "id AS _key_hash")
    with settings(spark, LARGE_TABLE_CONFIG):
        results = (
            skew_aware_join(facts, lookup, "k", how),
            facts.join(lookup, "k", how),
        )
        assert_results_equal(*(result.drop("unhashable") for result in results))


def test_table_is_broadcast_only_below_size_threshold(spark, plan_of):
    facts, lookup = spark.range(10), spark.range(1000)
    with settings(spark, LARGE_TABLE_CONFIG):
        assert "Broadcast" in plan_of(
            skew_aware_join(facts, broadcast_if_small(lookup), "id")
        )
        assert "Broadcast" not in plan_of(
            skew_aware_join(facts, broadcast_if_small(lookup, 1000), "id")
        )


def test_shuffle_partitions_scale_with_input_and_never_decrease(
    spark, data_dirs, plan_of, monkeypatch
):
    def get_orders_plan() -> str:
        return plan_of(load_tables(spark, data_dirs["sample"])["orders"])

    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": 7}
    ):
        assert ", 7), ENSURE_REQUIREMENTS" in get_orders_plan()
        with monkeypatch.context() as patch:
            patch.setattr(Location, "total_bytes", lambda _: 2**40)
            assert ", 4096), ENSURE_REQUIREMENTS" in get_orders_plan()
        assert ", 4096), ENSURE_REQUIREMENTS" in get_orders_plan()


def test_top_n_applies_group_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).selectExpr("id % 2 AS g", "id")
    _, before_shuffle = plan_of(top_n_per_group(df, ["g"], ["id"], 10, "place")).split(
        "Exchange"
    )
    assert "WindowGroupLimit" in before_shuffle


def test_large_month_is_written_in_parallel_and_supports_partition_pruning(
    spark, data_dirs, plan_of, tmp_path
):
    skewed_date = expr("if(hash(order_id) % 3 = 0, timestamp'2022-06-15', order_date)")
    cleaned_df = load_cleaned(spark, data_dirs["sample"]).withColumn(
        "order_date", skewed_date
    )
    with settings(spark, LARGE_TABLE_CONFIG):
        table = write_cleaned(checkpoint(cleaned_df.repartition(4)), str(tmp_path))
    assert len(list(tmp_path.glob("sales_month=2022-06-01/*.parquet"))) == 4
    plan = plan_of(table.read().filter("sales_month = date'2022-06-01'"), "formatted")
    assert "2022-06-01" in re.search(r"PartitionFilters: (.*)", plan)[1]


def test_large_csv_is_split_across_tasks_with_minimal_shuffle(spark, tmp_path):
    rows = [
        make_sale(f"o{i}", review_comment_message="two\nlines") for i in range(3000)
    ]
    uri = write_extract(tmp_path / "sales.csv", rows)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
        with task_totals(spark) as metrics:
            df = checkpoint(read_as_text(spark, uri))
    assert metrics["rows_shuffled"] < 100 and metrics["rows_read"] < 2.1 * 6000
    assert df.count() == len(rows) and largest_task_share(df) < 0.2


def test_small_csv_files_with_different_headers_use_single_scan(
    spark, plan_of, tmp_path
):
    (tmp_path / "lf.csv").write_bytes(b"a,b\n1,2\n")
    (tmp_path / "crlf.csv").write_bytes(b"b,a\r\n4,3\r\n")
    plan = plan_of(read_as_text(spark, str(tmp_path)))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_etl_does_not_reread_source_when_writing_tables(spark, tmp_path, monkeypatch):
    source = tmp_path / "sales.csv"

    def corrupt_source_and_write(*args):
        source.write_text("gone")
        return write_table_set(*args)

    monkeypatch.setattr(etl, "write_table_set", corrupt_source_and_write)
    run = etl.run_etl(
        spark, write_extract(source, [make_sale()]), str(tmp_path / "tables")
    )
    counts = {row.count_name: row.row_count for row in run.report.collect()}
    assert counts["input_rows"] == counts["orders"] == 1
