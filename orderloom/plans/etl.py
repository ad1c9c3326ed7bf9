"""Batch ETL job that loads a raw extract into tables, with an entry point for each stage."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from orderloom.operators.cleaning import (
    REJECT_REASON,
    CleaningRules,
    all_present,
    audit_cleaning,
    audit_counts,
    clean,
    reject_reason,
    standardize,
    with_reject_reason,
)
from orderloom.operators.tables import (
    TableDefinition,
    validate_definitions,
    count_table_rows,
    least_row_by_window,
)
from orderloom.plans.sales import (
    SALES_RULES,
    SALES_TABLES,
    SplitTables,
    Tables,
    restore_source_column_names,
)
from orderloom.plans.stored_rules import resolve_rules, save_rules
from orderloom.schema import SALES_COLUMNS, quoted
from orderloom.session import create_report_df, scale_shuffle_partitions
from orderloom.sources.csv_extract import read_extract
from orderloom.sources.csv_lines import Dialect
from orderloom.sources.files import Location, require_source_outside_output
from orderloom.sources.formats import StorageConfig, read_table, select_typed, store
from orderloom.sources.scratch import staged
from orderloom.sources.table_set import should_write, write_table_set

log = logging.getLogger(__name__)


class CleaningResult(NamedTuple):
    """Cleaned rows and the audit counts of input, dropped (by reason) and output rows."""

    rows: DataFrame
    counts: dict[str, int]


class EtlResult(NamedTuple):
    """Result of an ETL run: the output tables by name and a row count report."""

    tables: Tables
    report: DataFrame


def read_sales(
    spark: SparkSession,
    source_uri: str,
    file_format: str = "csv",
    columns: Mapping[str, str] = SALES_COLUMNS,
    **options: object,
) -> DataFrame:
    """Read the required columns of a raw extract by name, ignoring any others.

    Accepts Spark reader options; CSV defaults to comma-separated UTF-8 with a header. CSV options
    that `Dialect` does not support fall back to Spark's parser, which uses one task per file.
    """
    scale_shuffle_partitions(spark, Location(spark, source_uri).total_bytes())
    if file_format == "csv":
        if dialect := Dialect.of(options):
            return read_extract(spark, source_uri, columns, dialect)
        options = {"header": True, "enforceSchema": False, "mode": "FAILFAST"} | options
    return select_typed(
        read_table(spark, source_uri, file_format, **options), columns, source_uri
    )


def ingest(
    spark: SparkSession,
    source_uri: str,
    file_format: str = "csv",
    output_uri: str | None = None,
    **options: object,
) -> DataFrame:
    """Run the ingestion stage: read the extract, log the record count and return the records.

    If `output_uri` is set, the records are written there and the source is read only once. The
    output is zstd Parquet, since Snappy barely compresses the IDs that make up much of a raw row.
    """
    raw = read_sales(spark, source_uri, file_format, **options)
    if output_uri:
        require_source_outside_output(spark, source_uri, output_uri)
        raw = store(raw, output_uri, StorageConfig(compression="zstd"))
    log.info("Read %d records from %s", raw.count(), source_uri)
    return raw


def run_cleaning(raw: DataFrame, rules: CleaningRules = SALES_RULES) -> CleaningResult:
    """Run the cleaning stage and log audit counts, scanning only the columns used to filter."""
    return CleaningResult(
        clean(raw, rules), _log_audit_counts(audit_cleaning(raw, rules))
    )


@contextmanager
def cleaned_once(
    raw: DataFrame, rules: CleaningRules = SALES_RULES
) -> Iterator[CleaningResult]:
    """Clean the raw rows in a single pass and stage the result until the context exits.

    Rejected rows are only counted, so they are staged with their reason but without their values.
    """
    typed_df = standardize(raw, rules)
    flagged_df = typed_df.withColumn(REJECT_REASON, reject_reason(typed_df, rules))
    reason = col(REJECT_REASON)
    # Spark skips parsing masked values, but strict mode must validate every value.
    strict_columns = (*rules.times, *rules.numbers) if rules.strict else ()
    columns_to_mask = [
        name
        for name in flagged_df.columns
        if name not in (REJECT_REASON, *strict_columns)
    ]
    mask_exprs = {
        name: when(reason.isNull(), col(quoted(name))) for name in columns_to_mask
    }
    # Compute the counts from the staged reason column. An Observation would leave the session unable
    # to apply some MLlib models in Spark 4.1.
    with staged(flagged_df.withColumns(mask_exprs), "zstd") as staged_df:
        counts = _log_audit_counts(staged_df.agg(*audit_counts(reason)))
        yield CleaningResult(
            staged_df.filter(reason.isNull()).drop(REJECT_REASON), counts
        )


def quarantine_rejects(
    raw: DataFrame, output_uri: str, rules: CleaningRules = SALES_RULES
) -> DataFrame:
    """Write rejected rows with their raw values and reject reason, for repair and reload."""
    return store(
        with_reject_reason(raw, rules).filter(isnotnull(REJECT_REASON)), output_uri
    )


def normalize(
    cleaned_df: DataFrame,
    output_root: str,
    definitions: Sequence[TableDefinition] = SALES_TABLES,
    rules: CleaningRules = SALES_RULES,
) -> EtlResult:
    """Run the normalization stage: write cleaned rows as tables and reconcile the row counts.

    Each table scans its own columns of `cleaned_df`, so it should be backed by columnar files.
    The report breaks down each table's source rows into null-key, duplicate and written rows.
    """
    split_tables = SplitTables(cleaned_df, definitions, rules, least_row_by_window)
    tables = write_table_set(cleaned_df.sparkSession, split_tables, output_root)
    save_rules(cleaned_df.sparkSession, output_root, rules)

    source_df = restore_source_column_names(cleaned_df, rules)
    count_exprs = [
        struct(
            lit(definition.name).alias("table_name"),
            F.count("*").alias("source_rows"),
            count_if(~all_present(source_df, definition.key)).alias("null_key_rows"),
        )
        for definition in definitions
    ]
    source_counts_df = source_df.agg(array(*count_exprs).alias("tables")).select(
        inline("tables")
    )
    report_df = source_counts_df.join(
        count_table_rows(tables), "table_name"
    ).selectExpr(
        "table_name",
        "source_rows",
        "null_key_rows",
        "source_rows - null_key_rows - row_count AS duplicate_rows",
        "row_count AS written_rows",
    )
    return EtlResult(tables, report_df)


def run_etl(
    spark: SparkSession,
    source_uri: str,
    output_root: str,
    *,
    file_format: str = "csv",
    reader_options: Mapping[str, object] | None = None,
    storage: StorageConfig = StorageConfig(),
    columns: Mapping[str, str] = SALES_COLUMNS,
    rules: CleaningRules = SALES_RULES,
    definitions: Sequence[TableDefinition] = SALES_TABLES,
    concurrent_writes: int = 8,
) -> EtlResult:
    """Read and clean an extract, then write its tables as the table set in `output_root`.

    The source is parsed once, and the typed rows are staged as Parquet with their reject reason.
    Each table then reads only its own columns and needs one shuffle. Existing output is modified
    only after the whole source has been read. On failure, the staged data is cleaned up and the
    first error is raised; rerunning the job repairs the output.
    """
    require_source_outside_output(spark, source_uri, output_root)
    will_write = should_write(
        spark, [table.name for table in definitions], output_root, storage
    )
    if storage.mode == "append":
        rules = resolve_rules(spark, output_root, rules)
    raw = read_sales(spark, source_uri, file_format, columns, **reader_options or {})
    validate_definitions(definitions, raw)
    with cleaned_once(raw, rules) as (cleaned_df, counts):
        split_tables = SplitTables(cleaned_df, definitions, rules, least_row_by_window)
        tables = write_table_set(
            spark, split_tables, output_root, concurrent_writes, storage
        )
    if will_write:
        save_rules(spark, output_root, rules)

    audit_df = create_report_df(
        spark,
        [("audit", name, count) for name, count in counts.items()],
        "count_kind string, count_name string, row_count bigint",
    )
    return EtlResult(
        tables, audit_df.union(count_table_rows(tables).select(lit("table"), "*"))
    )


def _log_audit_counts(audit: DataFrame) -> dict[str, int]:
    counts = audit.first().asDict()
    log.info(
        "Cleaning read %(input_rows)d rows, dropped %(dropped_missing)d as missing and "
        "%(dropped_status)d by status, and kept %(output_rows)d",
        counts,
    )
    return counts
