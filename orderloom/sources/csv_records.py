"""Validate and parse landed CSV records, matching columns by the names in each file's header.

Input rows have the columns `record_id`, `file_uri`, `header_line` and `record_text`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    arrays_overlap,
    col,
    count,
    explode,
    get,
    is_valid_utf8,
    isnull,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    when,
)

from orderloom.functions.csv_fields import unescape_field, split_fields, split_header
from orderloom.functions.parsing import parse_as, parse_time
from orderloom.operators.joins import broadcast_if_small, skew_aware_join
from orderloom.schema import SALES_COLUMNS

FAULT_COLUMN = "fault"
REJECTED_HEADER = "refused_header"
MALFORMED_RECORD = "malformed_record"


def check_headers(
    records: DataFrame, required_columns: Iterable[str] = SALES_COLUMNS
) -> DataFrame:
    """Report missing, extra and duplicate columns per file and header, and whether it is valid."""
    header_names = split_header("header_line")
    required_names = _name_array(required_columns)

    def format_names(names: Column) -> Column:
        return array_join(sort_array(array_distinct(names)), ",")

    files = records.groupBy("file_uri", "header_line").agg(
        count("*").alias("record_count")
    )
    return files.select(
        "file_uri",
        "header_line",
        regexp_replace("file_uri", r"\As3://", "s3a://").alias("read_uri"),
        "record_count",
        format_names(array_except(required_names, header_names)).alias(
            "missing_columns"
        ),
        format_names(array_except(header_names, required_names)).alias("extra_columns"),
        format_names(_find_duplicate_names(header_names)).alias("repeated_columns"),
        _is_valid_header(header_names, required_names).alias("accepted"),
    )


def parse_records(
    records: DataFrame, columns: Mapping[str, str] = SALES_COLUMNS, sep: str = ","
) -> DataFrame:
    """Parse each record into the typed `columns` and add a `fault` column.

    `fault` is `REJECTED_HEADER` if a required column is missing or duplicated, `MALFORMED_RECORD`
    for invalid quoting, encoding or field count, and null otherwise. Invalid records have nulls in
    all `columns`; in valid records, only values that fail to parse as their type become null.
    """
    parsed = _extract_fields(
        records, _resolve_header_layouts(records, columns, sep), sep
    )
    raw_values = col("_values")
    typed_columns = [
        _parse_field(raw_values[index], data_type).alias(name)
        for index, (name, data_type) in enumerate(columns.items())
    ]
    return parsed.select(*records.columns, FAULT_COLUMN, *typed_columns)


def _extract_fields(records: DataFrame, layouts: DataFrame, sep: str) -> DataFrame:
    """Add `FAULT_COLUMN` and, for valid records, extract `_values` by header position."""
    fields = col("_fields")
    is_well_formed = size(fields).eqNullSafe(col("_width")) & is_valid_utf8(
        "record_text"
    )
    fault = when(isnull("_positions"), REJECTED_HEADER).when(
        ~is_well_formed, MALFORMED_RECORD
    )
    values = transform(
        "_positions", lambda position: unescape_field(get(fields, position))
    )
    # The explode blocks pushdown of later filters on the fault, which would re-split each record.
    split_once = explode(array(split_fields(col("record_text"), sep)))
    return (
        skew_aware_join(records, layouts, "header_line")
        .withColumn("_fields", split_once)
        .withColumn(FAULT_COLUMN, fault)
        .withColumn("_values", when(isnull(FAULT_COLUMN), values))
    )


def _resolve_header_layouts(
    records: DataFrame, required_columns: Iterable[str], sep: str
) -> DataFrame:
    """Compute each distinct header's field count and, if valid, its required column positions."""
    header_names = split_header("header_line", sep)
    required_names = _name_array(required_columns)
    positions = transform(
        required_names,
        lambda name: (array_position(header_names, name) - 1).cast("int"),
    )
    layout = {
        "_width": size(header_names),
        "_positions": when(_is_valid_header(header_names, required_names), positions),
    }
    return broadcast_if_small(
        records.select("header_line").distinct().withColumns(layout)
    )


def _parse_field(text: Column, data_type: str) -> Column:
    return parse_time(text) if data_type == "timestamp" else parse_as(text, data_type)


def _name_array(names: Iterable[str]) -> Column:
    return split(lit(",".join(names)), ",")


def _find_duplicate_names(names: Column) -> Column:
    return F.filter(names, lambda name, index: array_position(names, name) <= index)


def _is_valid_header(header_names: Column, required_names: Column) -> Column:
    has_all_required = size(array_except(required_names, header_names)) == 0
    return has_all_required & ~arrays_overlap(
        _find_duplicate_names(header_names), required_names
    )
