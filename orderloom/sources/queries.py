"""Header validation, record parsing, format conversion and save mode queries on a data directory."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from orderloom.operators.tables import count_table_rows, union_by_name
from orderloom.plans.sales import load_cleaned, load_cleaned_increments, load_tables
from orderloom.schema import SALES_COLUMNS
from orderloom.session import create_report_df, run_concurrently
from orderloom.sources import datasets
from orderloom.sources.csv_records import FAULT_COLUMN, check_headers, parse_records
from orderloom.sources.files import join_uri
from orderloom.sources.formats import read_table, store, write_table
from orderloom.sources.scratch import checkpoint, make_scratch_uri
from orderloom.sources.table_set import write_table_set

_COPY_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {},
    "csv": {"header": True, "sep": "|", "compression": "gzip"},
}


def validate_extract_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed file's header against the required columns before loading."""
    return check_headers(datasets.extract_records(spark, data_dir))


def parse_extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid records of all landed files into the wide sales schema."""
    parsed_df = parse_records(datasets.extract_records(spark, data_dir))
    return parsed_df.filter(isnull(FAULT_COLUMN)).select("record_id", *SALES_COLUMNS)


def sink_parquet(
    spark: SparkSession, data_dir: str, output_uri: str | None = None
) -> DataFrame:
    """Write only the orders table as Snappy Parquet and read it back."""
    return store(
        load_tables(spark, data_dir)["orders"],
        output_uri or make_scratch_uri(spark, "orders"),
    )


def sink_format(
    spark: SparkSession, data_dir: str, output_uri: str | None = None
) -> DataFrame:
    """Write the orders table as zstd-compressed ORC partitioned by status, and read it back."""
    uri = output_uri or make_scratch_uri(spark, "orders-by-status")
    orders_df = load_tables(spark, data_dir)["orders"]
    write_table(
        orders_df, uri, "orc", partition_by=["order_status"], compression="zstd"
    )
    return read_table(spark, uri, "orc", orders_df.schema).select(*orders_df.columns)


def sink_table_set(
    spark: SparkSession, data_dir: str, output_uri: str | None = None
) -> DataFrame:
    """Write the nine tables used by the reports as a table set and return their row counts."""
    root = output_uri or make_scratch_uri(spark, "tables")
    return count_table_rows(write_table_set(spark, load_tables(spark, data_dir), root))


def convert_table_formats(
    spark: SparkSession, data_dir: str, output_uri: str | None = None
) -> DataFrame:
    """Write the reviews table as Parquet, ORC, JSON and gzipped CSV, and read each copy back."""
    root = output_uri or make_scratch_uri(spark, "formats")
    reviews_df = checkpoint(load_tables(spark, data_dir)["order_reviews"])

    def round_trip(file_format: str) -> DataFrame:
        uri = join_uri(root, file_format)
        options = _COPY_OPTIONS[file_format]
        write_table(reviews_df, uri, file_format, **options)
        copy_df = read_table(spark, uri, file_format, reviews_df.schema, **options)
        return copy_df.select(lit(file_format).alias("file_format"), "*")

    return union_by_name(run_concurrently(spark, round_trip, _COPY_OPTIONS))


def write_with_save_modes(
    spark: SparkSession, data_dir: str, output_uri: str | None = None
) -> DataFrame:
    """Write the cleaned extract and increments to the same path with each save mode in turn."""
    uri = output_uri or make_scratch_uri(spark, "save-modes")
    extract_df = load_cleaned(spark, data_dir)
    increments_df = load_cleaned_increments(spark, data_dir).drop(
        "batch_id", "exported_at"
    )
    steps = [
        (extract_df, "overwrite"),
        (increments_df, "append"),
        (extract_df, "ignore"),
        (extract_df, "error"),
        (increments_df, "overwrite"),
    ]
    results = []
    for step_no, (df, mode) in enumerate(steps, 1):
        is_rejected = _is_write_rejected(df, uri, mode)
        stored_df = read_table(spark, uri, schema=df.schema)
        results.append((step_no, mode, is_rejected, stored_df.count()))
    schema = "step_no int, save_mode string, refused boolean, row_count bigint"
    return create_report_df(spark, results, schema)


def _is_write_rejected(df: DataFrame, uri: str, mode: str) -> bool:
    try:
        write_table(df, uri, mode=mode)
    except AnalysisException as error:
        if error.getCondition() == "PATH_ALREADY_EXISTS":
            return True
        raise
    return False
