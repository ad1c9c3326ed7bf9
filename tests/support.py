"""Helpers for building small test inputs and comparing results against DuckDB."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orderloom.schema import (
    INCREMENT_COLUMNS,
    POINT_COLUMNS,
    RECORD_COLUMNS,
    SALES_COLUMNS,
    to_ddl,
)
from orderloom.session import create_report_df
from tests.awkward import format_csv_record

INPUT_COLUMNS = {
    "sales_wide": SALES_COLUMNS,
    "sales_increments": INCREMENT_COLUMNS,
    "extract_records": RECORD_COLUMNS,
    "zip_points": POINT_COLUMNS,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us"),
}


def make_sale(order_id: str | None = "o1", **overrides: object) -> dict[str, object]:
    """Return a raw sales row, valid unless `overrides` invalidate it. Omitted columns are null."""
    return {
        "order_id": order_id,
        "customer_id": "c1",
        "order_status": "delivered",
        "order_purchase_timestamp": "2023-01-02 03:04:05",
        "order_item_id": 1,
        "price": "10.00",
        **overrides,
    }


def create_df(
    spark: SparkSession,
    rows: Iterable[Mapping],
    columns: Mapping[str, str] = SALES_COLUMNS,
) -> DataFrame:
    return create_report_df(
        spark, ([row.get(name) for name in columns] for row in rows), to_ddl(columns)
    )


def write_parquet(
    path: Path, rows: Iterable[Mapping], columns: Mapping[str, str]
) -> None:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_extract(
    path: Path, rows: Iterable[Mapping], columns: Iterable[str] = SALES_COLUMNS
) -> str:
    """Write rows to a CSV file with a header, without using Spark."""
    records = [list(columns), *([row.get(name) for name in columns] for row in rows)]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(format_csv_record(record) + "\n" for record in records).encode()
    )
    return str(path)


def write_data_folder(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the four input tables as Parquet. Omitted tables are written empty."""
    for name, columns in INPUT_COLUMNS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), columns)
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples in a deterministic order, nulls last."""
    table = _strip_time_zones(result)
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, comparing doubles within a tolerance."""
    actual = _strip_time_zones(actual)
    expected = _strip_time_zones(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def task_totals(spark: SparkSession) -> Iterator[Counter]:
    """Record a Spark event log for the block and aggregate task I/O and shuffle metrics on exit."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    totals = Counter()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "tasks",
            jvm.scala.Option.empty(),
            log_uri,
            conf,
            context.hadoopConfiguration(),
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            yield totals
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        lines = [
            line for log in Path(log_dir).glob("*/events_*") for line in log.open("rb")
        ]
    for metrics in filter(
        None, (json.loads(line).get("Task Metrics") for line in lines)
    ):
        totals["rows_read"] += metrics["Input Metrics"]["Records Read"]
        totals["bytes_read"] += metrics["Input Metrics"]["Bytes Read"]
        totals["bytes_written"] += metrics["Output Metrics"]["Bytes Written"]
        totals["rows_shuffled"] += metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        totals["bytes_shuffled"] += metrics["Shuffle Write Metrics"][
            "Shuffle Bytes Written"
        ]
        shuffle_rows_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
        totals["largest_task_rows"] = max(
            totals["largest_task_rows"], shuffle_rows_read
        )


def list_data_files(data_dir: Path) -> set[Path]:
    return set(data_dir.rglob("*.parquet"))


def _strip_time_zones(result: DataFrame | pa.Table) -> pa.Table:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sort_key(value: object) -> tuple:
    if value is None:
        return (2,)
    return (1,) if isinstance(value, float) and math.isnan(value) else (0, value)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1.5e-6)
    return actual == expected
