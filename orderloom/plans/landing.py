"""Load a batch of landed CSV files, quarantining invalid files and records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from orderloom.operators.cleaning import (
    REJECT_REASON,
    INVALID_STATUS_REASON,
    CleaningRules,
    clean,
    with_reject_reason,
)
from orderloom.operators.tables import least_row_by_window
from orderloom.plans.etl import EtlResult
from orderloom.plans.sales import SALES_RULES, SALES_TABLES, SplitTables
from orderloom.plans.stored_rules import save_rules
from orderloom.sources.csv_lines import Dialect
from orderloom.sources.csv_records import (
    FAULT_COLUMN,
    MALFORMED_RECORD,
    REJECTED_HEADER,
    parse_records,
)
from orderloom.sources.csv_splitting import read_records
from orderloom.sources.files import require_source_outside_output
from orderloom.sources.scratch import staged
from orderloom.sources.table_set import write_table_set

QUARANTINE = "quarantine"
LOAD_REPORT = "load_report"


def load_files(
    spark: SparkSession,
    source_uri: str,
    output_root: str,
    rules: CleaningRules = SALES_RULES,
    sep: str = ",",
    encoding: str = "UTF-8",
) -> EtlResult:
    """Split the CSV files in a directory into records and load them with `load_records`."""
    require_source_outside_output(spark, source_uri, output_root)
    with staged(
        read_records(spark, source_uri, Dialect(sep, encoding=encoding))
    ) as records_df:
        return load_records(records_df, output_root, rules, sep)


def load_records(
    records_df: DataFrame,
    output_root: str,
    rules: CleaningRules = SALES_RULES,
    sep: str = ",",
) -> EtlResult:
    """Overwrite the table set in `output_root` with tables built from all valid records.

    Records are parsed once. Two extra tables are written: `quarantine` holds each record that is
    malformed or has a rejected header, with its file, raw text and error, and `load_report` holds
    per-file record counts by outcome. The latter is also returned as the run's report.
    """
    has_error = isnotnull(FAULT_COLUMN)
    raw_text_exprs = {
        name: when(has_error, col(name)) for name in ("header_line", "record_text")
    }
    with staged(
        parse_records(records_df, sep=sep).withColumns(raw_text_exprs)
    ) as parsed_df:
        cleaned_df = clean(parsed_df.filter(~has_error), rules)
        outputs = {
            **SplitTables(cleaned_df, SALES_TABLES, rules, least_row_by_window),
            QUARANTINE: parsed_df.filter(has_error).select(
                *records_df.columns, FAULT_COLUMN
            ),
            LOAD_REPORT: _build_load_report(parsed_df, rules),
        }
        tables = write_table_set(
            records_df.sparkSession, outputs, output_root, len(outputs)
        )
    save_rules(records_df.sparkSession, output_root, rules)
    return EtlResult(tables, tables[LOAD_REPORT])


def _build_load_report(parsed_df: DataFrame, rules: CleaningRules) -> DataFrame:
    parse_error = col(FAULT_COLUMN)
    reason = col(REJECT_REASON)
    is_well_formed = parse_error.isNull()
    return (
        with_reject_reason(parsed_df, rules)
        .groupBy("file_uri")
        .agg(
            count("*").alias("record_count"),
            count_if(parse_error == REJECTED_HEADER).alias("refused_records"),
            count_if(parse_error == MALFORMED_RECORD).alias("malformed_records"),
            count_if(is_well_formed & (reason != INVALID_STATUS_REASON)).alias(
                "dropped_missing"
            ),
            count_if(is_well_formed & (reason == INVALID_STATUS_REASON)).alias(
                "dropped_status"
            ),
            count_if(is_well_formed & reason.isNull()).alias("kept_records"),
        )
    )
