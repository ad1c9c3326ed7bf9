"""Readers for the four input tables in a data directory, each stored as `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from orderloom.schema import (
    INCREMENT_COLUMNS,
    POINT_COLUMNS,
    RECORD_COLUMNS,
    SALES_COLUMNS,
)
from orderloom.session import scale_shuffle_partitions
from orderloom.sources.files import Location, join_uri
from orderloom.sources.formats import read_table, select_typed


def dataset_uri(data_dir: str, name: str) -> str:
    """Return the URI of the named table in `data_dir`."""
    return join_uri(data_dir, f"{name}.parquet")


def sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full extract: one raw row per item x payment x review of an order."""
    return _read(spark, dataset_uri(data_dir, "sales_wide"), SALES_COLUMNS)


def sales_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incremental batches: a snapshot of each order's rows as of `exported_at`."""
    return _read(spark, dataset_uri(data_dir, "sales_increments"), INCREMENT_COLUMNS)


def extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed records of landed CSV files, each with its file's header."""
    return _read(spark, dataset_uri(data_dir, "extract_records"), RECORD_COLUMNS)


def zip_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the geolocation points, several per zip prefix."""
    return _read(spark, dataset_uri(data_dir, "zip_points"), POINT_COLUMNS)


def _read(spark: SparkSession, uri: str, columns: Mapping[str, str]) -> DataFrame:
    scale_shuffle_partitions(spark, Location(spark, uri).total_bytes())
    return select_typed(read_table(spark, uri), columns, uri)
