"""A common reader and writer for all file formats that Spark supports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from orderloom.functions.parsing import parse_as
from orderloom.schema import quoted, require_columns
from orderloom.session import configure, create_report_df
from orderloom.sources.files import Location, resolve_uri

SAVE_MODES = ("overwrite", "append", "ignore", "error")

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Spark's text format defaults trim whitespace, truncate timestamps to milliseconds, treat
# backslashes as escapes and end a record at every line break. These defaults preserve values on a
# round trip; caller options override them.
_READ_DEFAULTS = {"csv": {"escape": '"', "multiLine": True}}
_WRITE_DEFAULTS = {
    "csv": {
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        **_MICROSECOND_TIMESTAMP_OPTIONS,
    },
    "json": _MICROSECOND_TIMESTAMP_OPTIONS,
    "parquet": {"compression": "snappy"},
}


@dataclass(frozen=True)
class StorageConfig:
    """Table storage settings. `compression` defaults to Snappy for Parquet, else Spark's default."""

    file_format: str = "parquet"
    compression: str | None = None
    mode: str = "overwrite"

    def __post_init__(self) -> None:
        if self.mode not in SAVE_MODES:
            raise ValueError(f"The save mode must be one of {', '.join(SAVE_MODES)}")

    @property
    def options(self) -> dict[str, object]:
        header = {"header": True} if self.file_format == "csv" else {}
        return header | ({"compression": self.compression} if self.compression else {})


def read_table(
    spark: SparkSession,
    uri: str,
    file_format: str = "parquet",
    schema: StructType | str | None = None,
    **options: object,
) -> DataFrame:
    """Read files directly from `uri`, forwarding options to Spark and propagating its errors."""
    reader = configure(spark).read.options(
        **_READ_DEFAULTS.get(file_format.lower(), {})
    )
    return reader.load(resolve_uri(uri), file_format, schema, **options)


def read_or_empty(spark: SparkSession, uri: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if Location(spark, uri).exists():
        return read_table(spark, uri, schema=schema)
    return create_report_df(spark, [], schema)


def write_table(
    df: DataFrame,
    uri: str,
    file_format: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    **options: object,
) -> None:
    """Write a DataFrame with the given save mode: `overwrite`, `append`, `ignore` or `error`."""
    writer = df.write.options(**_WRITE_DEFAULTS.get(file_format.lower(), {}))
    writer.save(
        resolve_uri(uri), file_format, mode, list(partition_by) or None, **options
    )


def store(
    df: DataFrame, uri: str, storage: StorageConfig = StorageConfig()
) -> DataFrame:
    """Write a DataFrame and read it back. By default, overwrite `uri` with Snappy Parquet."""
    write_table(df, uri, storage.file_format, storage.mode, **storage.options)
    return read_table(
        df.sparkSession, uri, storage.file_format, df.schema, **storage.options
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types; values that cannot be cast become null.

    Timestamps without a time zone are parsed as UTC. Columns whose target type is string are left
    unchanged, since the source may already have typed values that cleaning would otherwise parse.
    """
    source_types = dict(df.dtypes)

    def cast_column(name: str) -> Column:
        column = col(quoted(name))
        is_string = source_types[name] == "string"
        return (
            parse_as(column, types[name]) if is_string else column.try_cast(types[name])
        )

    columns_to_cast = [
        name for name in types if types[name] not in ("string", source_types[name])
    ]
    return df.withColumns({name: cast_column(name) for name in columns_to_cast})


def select_typed(
    df: DataFrame, columns: Mapping[str, str], dataset_name: str
) -> DataFrame:
    """Select the given columns and apply `cast_columns`; raise `SchemaError` if any is missing."""
    require_columns(df.columns, columns, dataset_name)
    return cast_columns(
        df if df.columns == list(columns) else df.select(*columns), columns
    )
