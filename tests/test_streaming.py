"""Test that streaming jobs match batch results across micro-batch splits, restarts and replays."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from orderloom.incremental.merges import LiveTableSet
from orderloom.plans.sales import SALES_RULES, load_cleaned_increments
from orderloom.schema import INCREMENT_COLUMNS, SALES_COLUMNS
from orderloom.statements import build_statement
from orderloom.streaming import runner
from orderloom.streaming.batch_audit import open_batch_audit, start_batch_audit
from orderloom.streaming.daily_sales import open_daily_sales, start_daily_sales
from orderloom.streaming.loading import read_cleaned, start_cleaning, start_table_set
from orderloom.streaming.order_status import read_order_status, start_order_status
from orderloom.streaming.runner import read_file_stream
from orderloom.streaming.totals import RunningTotals
from tests import awkward
from tests.support import (
    assert_results_equal,
    collect_sorted_rows,
    run_sql,
    make_sale,
    task_totals,
    write_parquet,
)


class StreamHarness:
    """Manage a streaming job's input and output directories and run it one file per micro-batch."""

    def __init__(self, spark, base_dir, start, columns=INCREMENT_COLUMNS):
        self.spark = spark
        self.start = start
        self.columns = columns
        self.arrivals = base_dir / "arrivals"
        self.output = base_dir / "output"
        self.root = str(self.output)
        self.pieces = 0

    def land(self, rows) -> None:
        write_parquet(self.arrivals / f"{self.pieces}.parquet", rows, self.columns)
        self.pieces += 1

    def run(self) -> None:
        stream = read_file_stream(
            self.spark, str(self.arrivals), self.columns, maxFilesPerTrigger=1
        )
        self.start(stream, self.root).awaitTermination()

    def deliver(self, *rows) -> None:
        self.land(rows)
        self.run()

    def replay_last_piece(self) -> None:
        """Replay the last micro-batch, simulating a crash between its write and checkpoint commit."""
        commits_dir = self.output / "progress" / "commits"
        for name in (f"{self.pieces - 1}", f".{self.pieces - 1}.crc"):
            (commits_dir / name).unlink()
        self.run()


@pytest.fixture(params=[2, 64], ids=["compacting", "appending"])
def any_compaction(request, monkeypatch):
    monkeypatch.setattr(runner, "PIECES_PER_COMPACTION", request.param)


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month)


def make_export_row(
    order_id: str | None, export_day: int, batch_id: int = 1, **overrides: object
) -> dict:
    return make_sale(
        order_id, batch_id=batch_id, exported_at=day(export_day), **overrides
    )


def test_cleaned_rows_are_appended_exactly_once(spark, data_dirs, tmp_path):
    rows = awkward.tables()["sales_increments"]
    harness = StreamHarness(spark, tmp_path, start_cleaning)
    harness.deliver(*rows[:100])
    harness.replay_last_piece()
    harness.land([])
    harness.deliver(*rows[100:])
    expected = load_cleaned_increments(spark, data_dirs["awkward"])
    assert_results_equal(read_cleaned(spark, harness.root), expected)


def test_running_query_picks_up_new_files(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, start_cleaning)
    harness.land([make_export_row("first", 1)])
    query = start_cleaning(
        read_file_stream(spark, str(harness.arrivals)), harness.root, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_parquet(
            tmp_path / "next.parquet", [make_export_row("second", 2)], INCREMENT_COLUMNS
        )
        (tmp_path / "next.parquet").rename(harness.arrivals / "next.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_cleaned(spark, harness.root).count() == 2


def test_all_streamed_tables_match_batch_output(
    spark, data_dirs, tmp_path, any_compaction
):
    rows = awkward.tables()["sales_wide"]
    harness = StreamHarness(spark, tmp_path, start_table_set, SALES_COLUMNS)
    harness.deliver(*rows[2::3])
    harness.land(rows[0::3])
    harness.deliver(*rows[1::3])
    harness.replay_last_piece()
    for name, table in LiveTableSet(spark, harness.root).read().items():
        expected = run_sql(data_dirs["awkward"], build_statement(f"table_{name}"))
        assert_results_equal(table.drop("exported_at"), expected)


def test_batch_audit_spans_micro_batches_and_handles_late_rows(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, start_batch_audit)
    audit = open_batch_audit(spark, harness.root)
    harness.deliver(
        make_export_row("a", 5),
        make_export_row(None, 3),
        make_export_row("b", 4, 2),
        make_export_row("c", 5, 2),
    )
    harness.deliver(
        make_export_row("d", 9, 2, order_status="canceled"), make_export_row("e", 8, 4)
    )
    harness.replay_last_piece()
    assert collect_sorted_rows(audit.read()) == [
        (1, 2, 1, 0, 1, 0, day(5)),
        (2, 3, 0, 1, 2, 1, day(9)),
        (4, 1, 0, 0, 1, 1, day(8)),
    ]
    harness.land([])
    harness.deliver(make_export_row("straggler", 6))
    assert collect_sorted_rows(
        audit.read().select("batch_id", "input_rows", "late_rows")
    ) == [
        (1, 3, 0),
        (2, 3, 2),
        (4, 1, 1),
    ]


def test_late_exports_merge_into_status_history_by_event_time(
    spark, tmp_path, any_compaction
):
    harness = StreamHarness(spark, tmp_path, start_order_status)
    shipped = [
        make_export_row("o1", export_day, order_status="shipped")
        for export_day in (2, 6, 6)
    ]
    harness.deliver(
        *shipped,
        make_export_row(None, 1),
        make_export_row("o2", 1, order_status=None),
        make_export_row("o3", 1),
    )
    harness.deliver(make_export_row("o1", 4, order_status="invoiced"))
    harness.replay_last_piece()
    unchanged_order = ("o3", "delivered", "delivered", day(1), day(1), 1, 0)
    assert collect_sorted_rows(read_order_status(spark, harness.root)) == [
        ("o1", "shipped", "shipped", day(2), day(6), 3, 2),
        unchanged_order,
    ]
    harness.deliver(make_export_row("o1", 6, order_status="invoiced"))
    assert collect_sorted_rows(read_order_status(spark, harness.root)) == [
        ("o1", "shipped", "invoiced", day(2), day(6), 3, 1),
        unchanged_order,
    ]


def test_revenue_correction_is_applied_exactly_once_despite_failures(
    spark, tmp_path, monkeypatch
):
    harness = StreamHarness(spark, tmp_path, start_daily_sales)
    daily_sales = open_daily_sales(spark, harness.root)
    march = {"order_purchase_timestamp": "2023-03-01 00:00:00"}
    original_row = make_export_row("moves", 2)
    harness.deliver(
        original_row,
        original_row,
        make_export_row("stays", 2, price="Infinity", **march),
    )
    assert collect_sorted_rows(daily_sales.read()) == [
        (date(2023, 1, 2), 1, 10),
        (date(2023, 3, 1), 1, 0),
    ]

    def advance_then_fail(totals, *args, original_advance=RunningTotals.advance):
        original_advance(totals, *args)
        raise ConnectionError("storage is gone")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(RunningTotals, "advance", advance_then_fail)
        harness.deliver(
            make_export_row("moves", 3, price="7.255", **march),
            make_export_row("stays", 1, price="99"),
        )
    harness.run()
    harness.replay_last_piece()
    harness.deliver(original_row, make_export_row("moves", 9, order_status="canceled"))
    assert collect_sorted_rows(daily_sales.read()) == [
        (date(2023, 3, 1), 2, Decimal("7.26"))
    ]


@pytest.mark.parametrize(
    "start", [start_order_status, start_daily_sales, start_table_set]
)
def test_micro_batch_io_does_not_grow_with_history(spark, tmp_path, start):
    def measure_io_bytes(history_size: int) -> int:
        harness = StreamHarness(spark, tmp_path / str(history_size), start)
        harness.deliver(
            *(
                make_export_row(f"o{n}", 1, customer_unique_id=f"c{n}")
                for n in range(history_size)
            )
        )
        existing_paths = set(harness.output.rglob("*"))
        with task_totals(spark) as metrics:
            harness.deliver(
                *(
                    make_export_row(f"o{n}", 2, customer_unique_id=f"c{n}")
                    for n in range(20)
                )
            )
        new_file_bytes = sum(
            path.stat().st_size
            for path in set(harness.output.rglob("*")) - existing_paths
        )
        return metrics["bytes_read"] + metrics["bytes_written"] + new_file_bytes

    assert measure_io_bytes(30_000) < 1.1 * measure_io_bytes(3_000)


def test_restarted_stream_reuses_saved_rules_and_rejects_changes(spark, tmp_path):
    rules = replace(SALES_RULES, allowed_statuses=("invoiced",))
    harness = StreamHarness(
        spark, tmp_path, lambda df, root: start_cleaning(df, root, rules=rules)
    )
    harness.deliver(
        make_export_row("a", 1, order_status="invoiced"), make_export_row("b", 1)
    )
    harness.start = start_cleaning
    harness.deliver(
        make_export_row("c", 1, order_status="invoiced"), make_export_row("d", 1)
    )
    assert collect_sorted_rows(
        read_cleaned(spark, harness.root).select("order_id")
    ) == [("a",), ("c",)]
    with pytest.raises(ValueError, match="other cleaning rules"):
        start_cleaning(
            read_file_stream(spark, str(harness.arrivals)),
            harness.root,
            rules=SALES_RULES,
        )
