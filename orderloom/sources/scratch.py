"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.files import Location, join_uri
from orderloom.sources.formats import StorageConfig, store

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder named by `spark.checkpoint.dir`, and make sure that checkpoints use it.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="orderloom-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def make_scratch_uri(spark: SparkSession, prefix: str) -> str:
    """Return a unique URI in the shared directory for output with no explicit destination."""
    return join_uri(shared_folder(spark), f"{prefix}-{uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory to avoid recomputation or truncate lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame, compression: str | None = None) -> Iterator[DataFrame]:
    """Materialize a DataFrame as temporary Parquet files for the duration of a `with` block.

    For wide tables this outperforms a checkpoint or cache because later jobs can prune columns.
    """
    spark = rows.sparkSession
    with Location(spark, shared_folder(spark)).temporary_folder() as staging_dir:
        yield store(
            rows, join_uri(staging_dir, "rows"), StorageConfig(compression=compression)
        )


def spilled(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet until application exit, for results that outlive a call."""
    spark = rows.sparkSession
    return store(
        rows, join_uri(Location(spark, shared_folder(spark)).session_folder(), "rows")
    )
