"""Test that merges and backfills are order-independent, idempotent and rewrite only affected data."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from orderloom.incremental.backfill import backfill
from orderloom.incremental.merges import LiveOrders, LiveTableSet, merge_and_report
from orderloom.operators import joins
from orderloom.operators.cleaning import clean
from orderloom.plans.cleaned_store import write_cleaned
from orderloom.plans.sales import (
    LINKED_TABLES,
    ORDER_ITEMS,
    SALES_RULES,
    load_cleaned,
    load_cleaned_increments,
    load_tables,
)
from orderloom.quality.reconciliation import rebuild_wide_rows
from orderloom.reports.items import sold_items, sold_orders
from orderloom.reports.revenue import monthly_metrics
from orderloom.schema import INCREMENT_COLUMNS
from orderloom.session import settings
from orderloom.sources import datasets
from orderloom.sources.files import IncompleteWriteError
from orderloom.sources.partitioned import PartitionedTable
from orderloom.sources.table_set import write_table_set
from orderloom.statements import build_statement
from tests.support import (
    assert_results_equal,
    list_data_files,
    create_df,
    collect_sorted_rows,
    run_sql,
    make_sale,
    task_totals,
)

SHUFFLED_BATCHES = (7, 1, 3, 7, 2)


def bought(order_id: str, purchase_date: str, **overrides: object) -> dict:
    return make_sale(
        order_id, order_purchase_timestamp=f"{purchase_date} 12:00:00", **overrides
    )


def make_increment(spark, export_day: int, *rows: dict):
    batch_metadata = {"batch_id": 1, "exported_at": datetime(2024, 1, export_day)}
    return create_df(spark, [batch_metadata | row for row in rows], INCREMENT_COLUMNS)


def test_orders_merge_is_order_independent_and_idempotent(spark, data_dirs, tmp_path):
    data_dir = data_dirs["awkward"]
    increments = datasets.sales_increments(spark, data_dir)
    orders = LiveOrders(spark, str(tmp_path))
    orders.reset(datasets.sales_wide(spark, data_dir))
    for batch_id in SHUFFLED_BATCHES:
        orders.merge(increments.filter(f"batch_id = {batch_id}"))
    assert_results_equal(
        orders.read(), run_sql(data_dir, build_statement("upsert_orders"))
    )

    files_before = list_data_files(tmp_path)
    assert set(orders.merge(increments)) == {"unchanged"}
    assert list_data_files(tmp_path) == files_before


def test_items_merge_in_any_order_even_before_initial_load(spark, data_dirs, tmp_path):
    data_dir = data_dirs["awkward"]
    tables = LiveTableSet(spark, str(tmp_path), [ORDER_ITEMS])
    for batch_id in SHUFFLED_BATCHES:
        tables.merge(
            load_cleaned_increments(spark, data_dir).filter(f"batch_id = {batch_id}")
        )
    tables.merge(load_cleaned(spark, data_dir))
    assert_results_equal(
        tables.read()["order_items"],
        run_sql(data_dir, build_statement("upsert_order_items")),
    )


def test_only_newer_export_restores_canceled_order(spark, tmp_path):
    orders = LiveOrders(spark, str(tmp_path))
    orders.merge(make_increment(spark, 5, make_sale(order_status="canceled")))
    orders.merge(make_increment(spark, 4, make_sale()))
    assert orders.read().collect() == []
    orders.merge(make_increment(spark, 6, make_sale()))
    assert collect_sorted_rows(orders.read().select("exported_at")) == [
        (datetime(2024, 1, 6),)
    ]


def test_merge_does_not_rewrite_unaffected_partitions(spark, tmp_path):
    orders = LiveOrders(spark, str(tmp_path))
    orders.reset(
        create_df(
            spark, [bought("old", "2021-01-05"), bought("mistyped", "0023-11-05")]
        )
    )
    old_files = list_data_files(tmp_path / "first_period=2021-01-01")
    increment = make_increment(
        spark, 1, bought("mistyped", "2023-11-05"), bought("new", "2024-01-01")
    )
    assert orders.merge(increment) == {"inserted": 1, "updated": 1}
    assert old_files and old_files <= list_data_files(tmp_path)
    assert [row[3].year for row in collect_sorted_rows(orders.read())] == [
        2023,
        2024,
        2021,
    ]


def test_merge_recovers_from_failed_overwrite_without_data_loss(
    spark, tmp_path, monkeypatch
):
    orders = LiveOrders(spark, str(tmp_path))
    orders.reset(create_df(spark, [make_sale("bystander"), make_sale("changed")]))
    increment = make_increment(spark, 1, make_sale("changed", order_status="shipped"))

    # Simulate a storage outage that leaves corrupted files behind.
    def corrupt_partition_and_fail(*_):
        for file in list_data_files(tmp_path / "first_period=2023-01-01"):
            file.write_bytes(b"half written")
        raise ConnectionError("storage is gone")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(PartitionedTable, "_overwrite", corrupt_partition_and_fail)
        orders.merge(increment)
    with pytest.raises(IncompleteWriteError):
        orders.read()

    orders.merge(increment)
    assert collect_sorted_rows(orders.read().select("order_id", "order_status")) == [
        ("bystander", "delivered"),
        ("changed", "shipped"),
    ]


def test_table_set_merge_can_be_restarted(spark, data_dirs, tmp_path, monkeypatch):
    data_dir = data_dirs["awkward"]
    tables = LiveTableSet(spark, str(tmp_path))
    tables.reset(load_cleaned(spark, data_dir))
    increments = load_cleaned_increments(spark, data_dir)
    original_overwrite = PartitionedTable._overwrite

    def fail_on_order_items_write(table, *args):
        if table.uri.endswith("order_items"):
            raise ConnectionError("storage is gone")
        original_overwrite(table, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(PartitionedTable, "_overwrite", fail_on_order_items_write)
        merge_and_report(tables, increments)

    report_columns = ["table_name", "rows_after"]
    expected = run_sql(data_dir, build_statement("merge_table_set")).select(
        report_columns
    )
    assert_results_equal(
        merge_and_report(tables, increments).select(report_columns), expected
    )
    assert_results_equal(
        tables.read()["order_items"],
        run_sql(data_dir, build_statement("upsert_order_items")),
    )


def test_merge_casts_rows_to_target_schema(spark, tmp_path):
    orders = LiveOrders(spark, str(tmp_path))
    orders.reset(create_df(spark, [make_sale("7")]))
    orders.merge(
        make_increment(spark, 1, make_sale(order_status="shipped")).withColumn(
            "order_id", lit(7)
        )
    )
    assert collect_sorted_rows(orders.read().select("order_id", "order_status")) == [
        ("7", "shipped")
    ]


def test_reports_run_on_live_tables(spark, data_dirs, tmp_path):
    data_dir = data_dirs["awkward"]
    tables = LiveTableSet(spark, str(tmp_path), LINKED_TABLES)
    tables.reset(load_cleaned(spark, data_dir))
    assert_results_equal(
        sold_items(tables.read()), run_sql(data_dir, build_statement("sold_items"))
    )
    metrics = monthly_metrics(sold_orders(tables.read()))
    assert_results_equal(
        metrics, run_sql(data_dir, build_statement("monthly_sales_metrics"))
    )


def test_rebuilt_wide_rows_match_per_order_cross_product(spark, data_dirs):
    rebuilt_df = rebuild_wide_rows(load_tables(spark, data_dirs["awkward"]))
    rebuilt_df = rebuilt_df.withColumnsRenamed(SALES_RULES.renames)
    expected = run_sql(data_dirs["awkward"], build_statement("rebuilt_sales"))
    assert_results_equal(rebuilt_df, expected.select(rebuilt_df.columns))


def test_merge_compacts_appended_batches(spark, tmp_path):
    def make_cleaned_increment(export_day: int, price: str):
        return clean(
            make_increment(spark, export_day, make_sale(price=price)), SALES_RULES
        )

    tables = LiveTableSet(spark, str(tmp_path), [ORDER_ITEMS])
    tables.append(make_cleaned_increment(2, "2"), piece_no=0)
    assert tables.merge(make_cleaned_increment(1, "1")) == {
        "order_items": {"unchanged": 1}
    }
    assert spark.read.parquet(str(tmp_path / "order_items")).first().price == 2
    tables.append(make_cleaned_increment(3, "3"), piece_no=1)
    assert collect_sorted_rows(tables.read()["order_items"].select("price")) == [(3,)]


def test_live_tables_reject_batch_output_root(spark, tmp_path):
    write_table_set(spark, {"orders": spark.range(1)}, str(tmp_path))
    with pytest.raises(ValueError, match="root of their own"):
        LiveTableSet(spark, str(tmp_path))


def test_backfill_moves_cancels_and_adds_orders(spark, tmp_path):
    initial_rows = [
        bought("untouched", "2023-01-05"),
        bought("canceled", "2023-02-05"),
        bought("moved", "2023-03-05"),
        bought("neighbour", "2023-03-06"),
    ]
    table = write_cleaned(
        clean(create_df(spark, initial_rows), SALES_RULES), str(tmp_path)
    )
    january_files = list_data_files(tmp_path / "sales_month=2023-01-01")
    moved = bought("moved", "2023-04-05")
    canceled = initial_rows[1] | {"order_status": "canceled"}
    increments = make_increment(spark, 2, moved, moved, canceled).union(
        make_increment(spark, 1, initial_rows[1])
    )

    assert collect_sorted_rows(backfill(table, increments)) == [
        (date(2023, 1, 1), 1, 0, 0, 1, False),
        (date(2023, 2, 1), 1, 1, 0, 0, True),
        (date(2023, 3, 1), 2, 1, 0, 1, True),
        (date(2023, 4, 1), 0, 0, 2, 2, True),
    ]
    assert january_files and january_files <= list_data_files(tmp_path)
    backfilled_rows = collect_sorted_rows(spark.read.parquet(str(tmp_path)))
    assert [row[0] for row in backfilled_rows] == [
        "moved",
        "moved",
        "neighbour",
        "untouched",
    ]
    backfill(table, increments)
    assert collect_sorted_rows(table.read()) == backfilled_rows
    assert not list(tmp_path.glob("_staged-*"))


def test_write_cleaned_overwrites_all_partitions(spark, tmp_path):
    for purchase_date in ("2023-01-05", "2023-02-05"):
        cleaned_df = clean(create_df(spark, [bought("o1", purchase_date)]), SALES_RULES)
        table = write_cleaned(cleaned_df, str(tmp_path))
    assert collect_sorted_rows(table.read().select("sales_month")) == [
        (date(2023, 2, 1),)
    ]


@pytest.mark.parametrize("is_crowded", [False, True])
def test_merge_shuffles_only_candidate_rows(spark, tmp_path, monkeypatch, is_crowded):
    if is_crowded:
        monkeypatch.setattr(joins, "_FILTER_WORDS", 1)
    orders = LiveOrders(spark, str(tmp_path))
    orders.reset(create_df(spark, [make_sale(f"o{i}") for i in range(5000)]))
    changes = [make_sale(f"o{i}", order_status="shipped") for i in range(4995, 5002)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with task_totals(spark) as totals:
            assert orders.merge(make_increment(spark, 1, *changes)) == {
                "inserted": 2,
                "updated": 5,
            }
    assert totals["rows_shuffled"] < 1000
    status_counts = orders.read().groupBy("order_status").count()
    assert collect_sorted_rows(status_counts) == [("delivered", 4995), ("shipped", 7)]


def test_monthly_metrics_do_not_require_addresses(spark, data_dirs):
    tables = dict(load_tables(spark, data_dirs["awkward"]))
    del tables["customers"]
    metrics = monthly_metrics(sold_orders(tables, with_address=False))
    assert_results_equal(
        metrics, run_sql(data_dirs["awkward"], build_statement("monthly_sales_metrics"))
    )


def test_reset_shuffles_each_row_once(spark, tmp_path):
    orders = LiveOrders(spark, str(tmp_path))
    with task_totals(spark) as totals:
        orders.reset(create_df(spark, [make_sale(f"o{i}") for i in range(1000)]))
    assert totals["rows_shuffled"] == orders.read().count() == 1000
