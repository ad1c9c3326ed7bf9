"""Infer the column types of a CSV extract from all of its values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    posexplode,
    when,
)

from orderloom.functions.parsing import parse_as
from orderloom.session import create_report_df
from orderloom.sources.csv_extract import read_as_text
from orderloom.sources.formats import cast_columns

# Candidate types in order of preference, each mapped to the types that can represent its values.
_COMPATIBLE_TYPES = {
    "int": ("int", "bigint", "double"),
    "bigint": ("bigint", "double"),
    "double": ("double",),
    "date": ("date", "timestamp"),
    "timestamp": ("timestamp",),
}
_TYPE_BITS = {
    data_type: 1 << index for index, data_type in enumerate(_COMPATIBLE_TYPES)
}


def infer_types(raw_df: DataFrame) -> DataFrame:
    """Report each string column's null count and the first type compatible with all its values.

    Each value's compatible types form a bitmask, and the masks are ANDed per column, so each task
    shuffles one small row per column. Columns with no common type or only nulls stay `string`.
    """
    values = raw_df.select(posexplode(array("*")).alias("index", "text"))
    column_stats = values.groupBy((col("index") + 1).alias("column_no")).agg(
        bit_and(_compatible_type_mask(col("text"))).alias("fitting"),
        count_if(isnull("text")).alias("null_count"),
    )
    columns = create_report_df(
        raw_df.sparkSession,
        enumerate(raw_df.columns, 1),
        "column_no int, column_name string",
    )
    candidate_types = [
        when(col("fitting").bitwiseAND(bit) != 0, name)
        for name, bit in _TYPE_BITS.items()
    ]
    return columns.join(column_stats, "column_no", "left").select(
        "column_name",
        "column_no",
        coalesce(*candidate_types, lit("string")).alias("inferred_type"),
        coalesce("null_count", lit(0)).alias("null_count"),
    )


def read_inferred(spark: SparkSession, uri: str) -> DataFrame:
    """Read CSV files with an inferred schema. Inference requires an extra scan."""
    raw_df = read_as_text(spark, uri)
    column_types = {
        row.column_name: row.inferred_type for row in infer_types(raw_df).collect()
    }
    return cast_columns(raw_df, column_types)


def _compatible_type_mask(text: Column) -> Column:
    mask = when(text.isNull(), None)
    for data_type, compatible_types in _COMPATIBLE_TYPES.items():
        mask = mask.when(
            parse_as(text, data_type).isNotNull(),
            sum(map(_TYPE_BITS.get, compatible_types)),
        )
    return mask.otherwise(0)
