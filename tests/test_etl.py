"""Test the CSV-to-table batch ETL job: output, validation errors, reruns and restarts.

Malformed records are synthetic and storage failures are simulated.
"""

from __future__ import annotations

import os
from dataclasses import replace
from hashlib import sha256
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from orderloom.operators.tables import TableDefinition, least_row, least_row_by_window
from orderloom.plans import etl
from orderloom.plans.landing import QUARANTINE, load_files
from orderloom.plans.sales import (
    LINKED_TABLES,
    ORDERS,
    PRODUCTS,
    SALES_RULES,
    SALES_TABLES,
)
from orderloom.schema import SALES_COLUMNS, SchemaError
from orderloom.session import create_report_df, run_concurrently
from orderloom.sources import scratch, table_set
from orderloom.sources.datasets import sales_wide
from orderloom.sources.files import Location, IncompleteWriteError, resolve_uri
from orderloom.sources.formats import StorageConfig, read_table, store, write_table
from orderloom.sources.scratch import make_scratch_uri, shared_folder
from orderloom.sources.table_set import read_table_set, write_table_set
from orderloom.statements import build_statement
from tests.awkward import INFINITY, NAN
from tests.support import (
    assert_results_equal,
    list_data_files,
    create_df,
    collect_sorted_rows,
    run_sql,
    make_sale,
    task_totals,
    write_data_folder,
    write_extract,
)


@pytest.fixture
def root(tmp_path) -> Path:
    return tmp_path / "tables"


def test_etl_writes_expected_tables(spark, data_dirs, tmp_path, root):
    raw_rows = run_sql(data_dirs["sample"], "FROM sales_wide").to_pylist()
    source = write_extract(
        tmp_path / "sales.csv", raw_rows[::-1], ["note", *reversed(SALES_COLUMNS)]
    )
    run = etl.run_etl(spark, source, str(root))

    # CSV does not distinguish empty strings from nulls.
    csv_rows = [
        {name: value for name, value in row.items() if value != ""} for row in raw_rows
    ]
    data_dir = write_data_folder(tmp_path / "data", sales_wide=csv_rows)
    for table in SALES_TABLES:
        expected = run_sql(data_dir, build_statement(f"table_{table.name}"))
        assert_results_equal(spark.read.parquet(str(root / table.name)), expected)
    assert list(run.tables) == list(read_table_set(spark, str(root)))
    assert all(file.name.endswith(".snappy.parquet") for file in list_data_files(root))
    (audit,) = run_sql(data_dir, build_statement("cleaning_audit")).to_pylist()
    table_counts = dict(
        collect_sorted_rows(run_sql(data_dir, build_statement("table_counts")))
    )
    assert {
        name: count for _, name, count in collect_sorted_rows(run.report)
    } == audit | table_counts


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_json_and_orc_reads_preserve_types(spark, data_dirs, root, file_format):
    raw_df = sales_wide(spark, data_dirs["sample"])
    write_table(raw_df, str(root), file_format)
    assert_results_equal(etl.read_sales(spark, str(root), file_format), raw_df)


def test_empty_extract_produces_readable_empty_tables(spark, tmp_path, root):
    run = etl.run_etl(spark, write_extract(tmp_path / "sales.csv", []), str(root))
    assert [row.row_count for row in run.report.collect()] == [0] * 12
    stored_tables = read_table_set(spark, str(root))
    assert all(
        tuple(stored_tables[table.name].columns) == table.columns
        for table in SALES_TABLES
    )


def test_validation_failure_preserves_existing_output(spark, tmp_path, root):
    valid_csv = write_extract(tmp_path / "good.csv", [make_sale()])
    etl.run_etl(spark, valid_csv, str(root), definitions=[ORDERS])
    files_before = list_data_files(root)

    missing_column_csv = write_extract(
        tmp_path / "lacking.csv", [make_sale()], list(SALES_COLUMNS)[:-1]
    )
    with pytest.raises(SchemaError, match="review_answer_timestamp is missing"):
        etl.run_etl(spark, missing_column_csv, str(root))
    invalid_table = TableDefinition("colours", ("colour",), ("colour",))
    for definitions in ([ORDERS, invalid_table], [ORDERS, ORDERS]):
        with pytest.raises(SchemaError):
            etl.run_etl(spark, valid_csv, str(root), definitions=definitions)
    truncated_csv = tmp_path / "truncated.csv"
    truncated_csv.write_text(Path(valid_csv).read_text() + "o2,c2\n")
    with pytest.raises(Exception, match="Malformed CSV record"):
        etl.run_etl(spark, str(truncated_csv), str(root))
    with pytest.raises(ValueError, match="lies inside the output"):
        etl.run_etl(spark, os.path.relpath(valid_csv), tmp_path.as_uri())

    assert list_data_files(root) == files_before
    assert read_table_set(spark, str(root))["orders"].count() == 1


def test_rerun_overwrites_table_set_and_retires_undefined_tables(spark, tmp_path, root):
    old_csv, new_csv = (
        write_extract(tmp_path / f"{name}.csv", [make_sale(name)])
        for name in ("old", "new")
    )
    etl.run_etl(spark, old_csv, str(root), definitions=LINKED_TABLES)
    (root / "notes").mkdir()
    etl.run_etl(spark, new_csv, str(root))

    assert [
        row.order_id for row in read_table_set(spark, str(root))["orders"].collect()
    ] == ["new"]
    visible_names = {path.name for path in root.iterdir() if path.name[0] not in "._"}
    assert visible_names == {table.name for table in SALES_TABLES} | {"notes"}
    assert {file.parent.name for file in list_data_files(root / "_retired")} == {
        "order_customer"
    }


def test_partial_output_is_unreadable_until_restart(spark, tmp_path, root, monkeypatch):
    source = write_extract(
        tmp_path / "sales.csv", [make_sale(product_id="p1", seller_id="s1")]
    )

    def fail_on_products_write(df, uri, _):
        if uri.endswith("products"):
            store(df.union(df), uri)
            raise ConnectionError("storage is gone")
        return store(df, uri)

    with monkeypatch.context() as patch:
        patch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "scratch"))
        patch.setattr(table_set, "store", fail_on_products_write)
        with pytest.raises(ConnectionError):
            etl.run_etl(spark, source, str(root), concurrent_writes=1)
    assert list((tmp_path / "scratch").iterdir()) == []
    assert (root / "sellers").exists() and not (root / "orders").exists()
    with pytest.raises(IncompleteWriteError):
        read_table_set(spark, str(root))

    etl.run_etl(spark, source, str(root))
    expected_tables = etl.run_etl(spark, source, str(tmp_path / "undisturbed")).tables
    for name, table in read_table_set(spark, str(root)).items():
        assert_results_equal(table, expected_tables[name])


def test_load_files_loads_valid_rows_and_quarantines_bad_records(spark, tmp_path, root):
    landing_dir = tmp_path / "landed"
    rows = [
        make_sale("o1"),
        make_sale("o2", price="n/a"),
        make_sale("o3", order_status="canceled"),
    ]
    write_extract(landing_dir / "a.csv", rows)
    truncated_csv = Path(
        write_extract(landing_dir / "b.csv", rows, list(reversed(SALES_COLUMNS)))
    )
    truncated_csv.write_text(truncated_csv.read_text() + 'cut,off,"here')
    write_extract(landing_dir / "c.csv", [make_sale("o4")], ["order_id", "price"])
    run = load_files(spark, str(landing_dir), str(root))

    assert [
        (uri[-5:], *counts) for uri, *counts in collect_sorted_rows(run.report)
    ] == [
        ("a.csv", 3, 0, 0, 1, 1, 1),
        ("b.csv", 4, 0, 1, 1, 1, 1),
        ("c.csv", 1, 1, 0, 0, 0, 0),
    ]
    assert [row.order_id for row in run.tables["orders"].collect()] == ["o1"]
    assert collect_sorted_rows(
        run.tables[QUARANTINE].select("record_text", "fault")
    ) == [
        ('cut,off,"here', "malformed_record"),
        ("o4,10.00", "refused_header"),
    ]


def test_truncated_record_is_isolated_by_load_files_but_fails_etl(
    spark, tmp_path, root
):
    rows = [
        make_sale(f"o{n}", seller_city=None if n % 300 else "two\nlines")
        for n in range(1000)
    ]
    source = Path(write_extract(tmp_path / "sales.csv", rows))
    source.write_text(source.read_text().replace("\no500,", '\ncut,"off\no500,'))
    (counts,) = collect_sorted_rows(load_files(spark, str(source), str(root)).report)
    assert counts[1:] == (1001, 0, 1, 0, 0, 1000)
    with pytest.raises(Exception, match="a quote is not closed"):
        etl.run_etl(spark, str(source), str(root))


def test_non_dialect_options_fall_back_to_spark_reader(spark, tmp_path):
    source = write_extract(
        tmp_path / "sales.csv", [make_sale(seller_city="NA")], sorted(SALES_COLUMNS)
    )
    assert_results_equal(
        etl.read_sales(spark, source, nullValue="NA"), create_df(spark, [make_sale()])
    )


def test_table_set_respects_save_modes(spark, root):
    def write_and_count(num_rows: int, mode: str, file_format: str = "csv") -> int:
        tables = {"numbers": spark.range(num_rows)}
        storage = StorageConfig(file_format, mode=mode)
        write_table_set(spark, tables, str(root), storage=storage)
        stored_df = read_table_set(spark, str(root))["numbers"]
        assert stored_df.dtypes == [("id", "bigint")]
        return stored_df.count()

    assert [
        write_and_count(1, "error"),
        write_and_count(2, "append"),
        write_and_count(4, "ignore"),
    ] == [1, 3, 3]
    with pytest.raises(FileExistsError):
        write_and_count(8, "error")
    with pytest.raises(ValueError, match="not stored as orc"):
        write_and_count(8, "append", "orc")
    assert [write_and_count(8, "ignore"), write_and_count(16, "overwrite", "orc")] == [
        3,
        16,
    ]


@pytest.mark.parametrize("step", [0, 1])
def test_tables_remain_tracked_after_manifest_write_failure(
    spark, root, monkeypatch, step
):
    write_table_set(spark, {"old": spark.range(1)}, str(root))
    original_rename = Location._rename_over
    steps = iter(range(2))

    def fail_on_rename(location, source, target):
        if next(steps) < step:
            return original_rename(location, source, target)
        (root / "_manifest.json.partial").write_text('{"tab')
        if step:
            (root / "_manifest.json").unlink()
        raise ConnectionError("storage is gone")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Location, "_rename_over", fail_on_rename)
        write_table_set(spark, {"new": spark.range(1)}, str(root))
    write_table_set(spark, {"new": spark.range(1)}, str(root))
    assert (
        list(read_table_set(spark, str(root))) == ["new"]
        and not (root / "old").exists()
    )


def test_quarantined_rows_keep_all_raw_columns(spark, root):
    raw_df = create_df(
        spark,
        [make_sale("kept"), make_sale("dropped", price="1,5", customer_city=" x ")],
    )
    etl.quarantine_rejects(raw_df, str(root))
    quarantined_df = spark.read.parquet(str(root))
    assert_results_equal(
        quarantined_df.drop("reject_reason"), raw_df.filter("order_id = 'dropped'")
    )


@pytest.mark.parametrize(
    ("uri", "resolved"),
    [
        ("s3://bucket/s3://key", "s3a://bucket/s3://key"),
        ("s3a://bucket/key", "s3a://bucket/key"),
        ("/data/s3://key", "/data/s3://key"),
    ],
)
def test_only_leading_s3_scheme_is_rewritten(uri, resolved):
    assert resolve_uri(uri) == resolved


def test_read_and_write_errors_propagate(spark, root):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_table(spark, str(root))
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        write_table(spark.range(1), str(root), "papyrus")


def test_cluster_requires_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=str, setCheckpointDir=checkpoint_dirs.append
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))

    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:/shared"}, sparkContext=context
    )
    assert make_scratch_uri(session, "trial").startswith("hdfs:/shared/trial-")
    assert checkpoint_dirs == ["hdfs:/shared"]


def test_run_concurrently_stops_at_first_error(spark):
    started = []

    def invert(number: int) -> float:
        started.append(number)
        return 1 / number

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, invert, [1, 0, 2], width=1)
    assert started == [1, 0]
    assert run_concurrently(spark, invert, [1, 2, 4]) == [1, 0.5, 0.25]


def test_staged_rows_compress_below_raw_id_size(spark):
    ids_df = spark.range(10_000, numPartitions=1).selectExpr(
        "sha2(string(id), 256) AS order_id"
    )
    with task_totals(spark) as totals:
        with etl.cleaned_once(
            ids_df.crossJoin(create_df(spark, [make_sale()]).drop("order_id"))
        ) as cleaned:
            assert cleaned.rows.count() == 10_000
    assert totals["bytes_written"] < 0.7 * 64 * 10_000


def test_etl_shuffles_tables_without_null_flags(spark, tmp_path, root):
    measures = PRODUCTS.columns[3:]
    rows = [
        make_sale(
            product_id=f"p{n}",
            **{name: n**exponent % 9973 for exponent, name in enumerate(measures, 1)},
        )
        for n in range(3000)
    ]
    source = write_extract(tmp_path / "sales.csv", rows)
    with task_totals(spark) as baseline_totals:
        expected = PRODUCTS.extract(etl.read_sales(spark, source)).toArrow()
    with task_totals(spark) as totals:
        run = etl.run_etl(spark, source, str(root), definitions=[PRODUCTS])
    assert_results_equal(run.tables["products"], expected)
    assert totals["bytes_shuffled"] < 0.95 * baseline_totals["bytes_shuffled"]


def test_window_and_aggregate_deduplication_match(spark):
    texts = [None, "", "a", "B", "\U0001f4e6", "\uff5e"]
    pairs = product(product(texts, [None, -1.0, INFINITY, NAN]), repeat=2)
    rows = [
        (text, key, number) for key, pair in enumerate(pairs) for text, number in pair
    ]
    df = create_report_df(spark, rows, "_place string, k int, b double")
    assert_results_equal(least_row_by_window(df, ["k"]), least_row(df, ["k"]))


def test_window_deduplication_shuffles_one_row_per_key_per_task(spark):
    df = spark.range(10_000, numPartitions=4).selectExpr("id % 2 AS k", "id")
    with task_totals(spark) as totals:
        assert collect_sorted_rows(least_row_by_window(df, ["k"])) == [(0, 0), (1, 1)]
    assert totals["rows_shuffled"] == 2 * 4


def test_dropped_rows_are_counted_without_staging_their_values(spark):
    ids_df = spark.range(10_000, numPartitions=1).selectExpr(
        "sha2(string(id), 256) AS order_id",
        "if(id = 0, 'shipped', 'canceled') AS order_status",
    )
    raw_df = ids_df.crossJoin(create_df(spark, [make_sale()]).drop(*ids_df.columns))
    with task_totals(spark) as totals, etl.cleaned_once(raw_df) as cleaned:
        assert list(cleaned.counts.values()) == [10_000, 0, 9_999, 1]
        assert_results_equal(cleaned.rows, etl.run_cleaning(raw_df).rows)
    assert totals["bytes_written"] < 0.05 * 64 * 10_000


def test_strict_rules_raise_on_unparseable_value_in_dropped_row(spark, tmp_path, root):
    rows = [make_sale(), make_sale(order_status="canceled", freight_value="1,5")]
    source = write_extract(tmp_path / "sales.csv", rows)
    with pytest.raises(Exception, match="Unreadable value in freight_value"):
        etl.run_etl(spark, source, str(root), rules=replace(SALES_RULES, strict=True))


def test_ingested_records_compress_below_raw_id_size(spark, tmp_path, root):
    rows = [make_sale(sha256(str(i).encode()).hexdigest()) for i in range(10_000)]
    source = write_extract(tmp_path / "sales.csv", rows)
    assert_results_equal(
        etl.ingest(spark, source, output_uri=str(root)), create_df(spark, rows)
    )
    assert (
        sum(file.stat().st_size for file in list_data_files(root)) < 0.7 * 64 * 10_000
    )
