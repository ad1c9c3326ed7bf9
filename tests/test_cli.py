"""End-to-end tests that chain CLI commands into typical data workflows."""

from __future__ import annotations

import subprocess
import sys
from datetime import date, datetime
from pathlib import Path

import pytest

import orderloom
from orderloom import cli
from orderloom.schema import INCREMENT_COLUMNS, SchemaError
from tests.support import collect_sorted_rows, make_sale, write_extract, write_parquet

SALES = [
    make_sale(
        f"o{month}",
        order_purchase_timestamp=f"2023-0{month}-05 00:00:00",
        price=f"{10 * month}",
    )
    for month in (1, 2, 3)
] + [make_sale("dropped", order_status="canceled")]
CORRECTION = SALES[0] | {
    "batch_id": 1,
    "exported_at": datetime(2024, 1, 1),
    "price": "12",
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that resolves source and output paths relative to `tmp_path`."""
    write_extract(tmp_path / "sales.csv", SALES)

    def run_command(command: str, source: str, output: str | None = None):
        path_args = ["--source", str(tmp_path / source)]
        path_args += ["--output", str(tmp_path / output)] if output else []
        result = cli.run(spark, cli.parse_arguments([*command.split(), *path_args]))
        return None if result is None else collect_sorted_rows(result)

    return run_command


def test_etl_then_metrics_and_forecast_with_custom_horizon(run):
    assert ("table", "order_customer", 1) in run(
        "etl --link-table", "sales.csv", "tables"
    )
    assert [row[4] for row in run("metrics --format tables", "tables", "metrics")] == [
        10,
        20,
        30,
    ]
    assert run("forecast --horizon 2", "sales.csv", "forecast")[2:] == [
        ("total", "all", date(2023, 4, 1), 3, 10.0, 40.0),
        ("total", "all", date(2023, 5, 1), 3, 10.0, 50.0),
    ]


def test_pipeline_stages_run_individually(run):
    assert len(run("ingest", "sales.csv")) == 4
    assert run("quarantine", "sales.csv", "rejected") == [("status", 1)]
    monthly_summary = run("clean --statuses delivered canceled", "sales.csv", "cleaned")
    assert [row[1] for row in monthly_summary] == [2, 1, 1]
    assert ("orders", 4, 0, 0, 4) in run("normalize", "cleaned", "tables")
    with pytest.raises(SchemaError, match="order_customer"):
        run("metrics --format tables", "tables", "metrics")
    with pytest.raises(SchemaError, match="order_customer"):
        run("seed --link-table", "tables", "live")
    assert run("load-files", "sales.csv", "tables")[0][1:] == (4, 0, 0, 0, 1, 3)


def test_merge_backfill_and_stream_apply_incremental_batches(run, spark, tmp_path):
    write_extract(tmp_path / "week.csv", [CORRECTION], list(INCREMENT_COLUMNS))
    write_parquet(tmp_path / "feed" / "week.parquet", [CORRECTION], INCREMENT_COLUMNS)
    run("clean", "sales.csv", "cleaned")
    run("seed", "cleaned", "live")
    assert ("order_items", 3, 0, 1, 0, 3) in run("merge", "week.csv", "live")
    assert [row[-1] for row in run("backfill --format parquet", "feed", "cleaned")] == [
        1,
        0,
        0,
    ]
    run("stream daily --piece-bytes 1000000", "feed", "daily")
    daily_df = spark.read.parquet(str(tmp_path / "daily" / "current"))
    assert collect_sorted_rows(daily_df) == [(date(2023, 1, 5), 1, 12)]


def test_reports_reflect_incrementally_updated_tables(run, tmp_path):
    canceled = CORRECTION | SALES[2] | {"order_status": "canceled"}
    write_extract(
        tmp_path / "week.csv", [CORRECTION, canceled], list(INCREMENT_COLUMNS)
    )
    run("clean", "sales.csv", "cleaned")
    run("seed --link-table", "cleaned", "live")
    assert ("order_customer", 1, 0, 0, 1, 1) in run("merge", "week.csv", "live")
    assert [row[4] for row in run("metrics --format tables", "live", "metrics")] == [
        12,
        20,
    ]
    assert run("forecast --format tables", "live", "forecast")[-1][-1] == 28
    refreshed_rows = run(f"refresh --tables {tmp_path / 'live'}", "week.csv", "reports")
    assert [(row[5], row[-1]) for row in refreshed_rows] == [
        (12, None),
        (20, None),
        (None, 28),
    ]
    run("seed", "cleaned", "live")
    assert [row[4] for row in run("metrics --format tables", "live", "metrics")] == [
        10,
        20,
        30,
    ]


def test_merges_increments_into_tables_seeded_from_batch_output(run, tmp_path):
    write_extract(tmp_path / "week.csv", [CORRECTION], list(INCREMENT_COLUMNS))
    run("etl --link-table --output-format orc", "sales.csv", "tables")
    run("seed --link-table", "tables", "live")
    assert (tmp_path / "live" / "order_items" / "first_period=2023-01-01").exists()
    changes = run("merge", "week.csv", "live")
    assert ("order_items", 3, 0, 1, 0, 3) in changes
    assert all(rows_before == rows_after for _, rows_before, *_, rows_after in changes)
    assert [row[4] for row in run("metrics --format tables", "live", "metrics")] == [
        12,
        20,
        30,
    ]


def test_store_persists_and_enforces_its_cleaning_rules(run, tmp_path):
    overrides = {"order_purchase_timestamp": "05/01/2023", "order_status": "invoiced"}
    write_extract(tmp_path / "own.csv", [SALES[0] | overrides])
    write_extract(
        tmp_path / "week.csv", [CORRECTION | overrides], list(INCREMENT_COLUMNS)
    )
    rule_args = "--time-pattern dd/MM/yyyy --statuses invoiced"
    assert run(f"load-files {rule_args}", "own.csv", "tables")[0][-1] == 1
    run(f"clean {rule_args}", "own.csv", "cleaned")
    run("seed", "cleaned", "live")
    assert ("order_items", 1, 0, 1, 0, 1) in run("merge", "week.csv", "live")
    assert run("backfill", "week.csv", "cleaned") == [
        (date(2023, 1, 1), 1, 1, 1, 1, True)
    ]
    for command, output in (("merge", "live"), ("backfill", "cleaned")):
        with pytest.raises(ValueError, match="other cleaning rules"):
            run(f"{command} --statuses delivered", "week.csv", output)


def test_loads_semicolon_delimited_latin1_csv_into_clean_orc_tables(
    run, spark, tmp_path
):
    rows = [make_sale(customer_unique_id="u1", customer_city="São;\nJosé")]
    text = Path(write_extract(tmp_path / "latin.csv", rows)).read_text()
    (tmp_path / "latin.csv").write_bytes(text.replace(",", ";").encode("latin-1"))
    reader_args = "--option sep=; --option encoding=ISO-8859-1"
    etl_command = f"etl --link-table {reader_args} --output-format orc --compression zstd --mode error"
    run(etl_command, "latin.csv", "tables")
    assert list(tmp_path.glob("tables/customers/*.zstd.orc"))
    assert spark.read.orc(str(tmp_path / "tables/customers")).first()[2] == "São;\nJosé"
    with pytest.raises(FileExistsError):
        run(etl_command, "latin.csv", "tables")
    assert ("customers", 1, 1, 1, 0) in run("clean-tables", "tables", "clean")
    assert (
        run(
            f"reconcile {reader_args} --tables {tmp_path / 'tables'}",
            "latin.csv",
            "lost",
        )
        == []
    )


def test_named_query_can_write_its_result(run, data_dirs):
    assert run("query cleaning_audit", data_dirs["empty"], "audit") == [(0, 0, 0, 0)]


def test_rejects_output_path_containing_source(run):
    with pytest.raises(ValueError, match="lies inside the output"):
        run("quarantine", "sales.csv", ".")


def test_cli_exits_nonzero_on_failure(tmp_path):
    command = [
        sys.executable,
        "-m",
        "orderloom",
        "ingest",
        "--source",
        str(tmp_path / "absent"),
    ]
    project_root = Path(orderloom.__file__).parent.parent
    result = subprocess.run(
        command, cwd=project_root, capture_output=True, text=True, timeout=300
    )
    assert result.returncode != 0 and "PATH_NOT_FOUND" in result.stderr
