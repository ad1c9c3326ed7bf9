"""Spark session configuration, and helpers for running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Use UTC for day and month boundaries, and always split skewed join partitions.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Applied only if not already set on the session.
JOB_DEFAULTS = {
    # Skew is detected by compressed size, and rows that share a key compress very well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # The JVM does not JIT-compile larger methods, and codegen for 40 columns exceeds this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Each task holds several copies of the Arrow batch that it sends to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
}

# Applied only to the session created by the CLI.
APPLICATION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Above 2,000 partitions, skewed shuffle blocks would otherwise be reported as average-sized.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_BYTES_PER_PARTITION = 256 * 2**20
_MAX_PARTITIONS = 100_000


def configure(spark: SparkSession) -> SparkSession:
    """Apply `JOB_SETTINGS` and `JOB_DEFAULTS`. Called by every reader in this library."""
    for name, value in JOB_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in JOB_DEFAULTS.items():
        set_default(spark, name, value)
    return spark


def set_default(spark: SparkSession, name: str, value: str | int) -> None:
    """Set a config option unless it is already set on the session."""
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, value)


def scale_shuffle_partitions(spark: SparkSession, data_bytes: int) -> None:
    """Increase the initial shuffle partition count if it is too low for `data_bytes`.

    Overestimating is cheap because adaptive query execution coalesces small partitions.
    """
    target_partitions = min(data_bytes // _BYTES_PER_PARTITION, _MAX_PARTITIONS)
    if target_partitions > get_shuffle_partitions(spark):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, target_partitions)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def block_bytes(spark: SparkSession, file_count: int, total_bytes: int) -> int:
    """Return Spark's input split size for the files, pinning `minPartitionNum` to keep it stable.

    By default the size depends on the number of live executors, which can change between scans.
    """
    set_default(
        spark, "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    )
    min_partitions = int(spark.conf.get("spark.sql.files.minPartitionNum"))
    open_cost = spark._jconf.filesOpenCostInBytes()
    max_bytes = spark._jconf.filesMaxPartitionBytes()
    return min(
        max_bytes,
        max(open_cost, (total_bytes + file_count * open_cost) // min_partitions),
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`; for a scan, this is the total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def will_broadcast(df: DataFrame) -> bool:
    """Return whether a join will broadcast `df`, based on a hint or its estimated size."""
    if df._jdf.queryExecution().analyzed().nodeName() == "ResolvedHint":
        return True
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return threshold >= 0 and estimate_size_bytes(df) <= threshold


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def build_session(app_name: str = "orderloom") -> SparkSession:
    """Create a session for the CLI; the master and credentials come from the deployment."""
    builder = SparkSession.builder.appName(app_name).config(map=APPLICATION_SETTINGS)
    return configure(builder.getOrCreate())


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    width: int = 8,
) -> list[Result]:
    """Run `action` on each item using up to `width` threads, and return results in input order.

    This lets small jobs use the cores that a large job leaves idle. After a failure, pending items
    are skipped, running ones finish, and the first error is raised.
    """
    errors: list[Exception] = []

    def run_action(item: Item) -> Result | None:
        try:
            return None if errors else action(item)
        except Exception as error:
            errors.append(error)
            return None

    # Wrap each call separately so that threads do not share Spark local properties.
    with ThreadPoolExecutor(width) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_action), item)
            for item in items
        ]
    if errors:
        raise errors[0]
    return [future.result() for future in futures]


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as a job's summary metrics."""
    struct, rows = StructType.fromDDL(schema), list(rows)
    # Arrow data is embedded in the query plan, whereas reading a list would need Python workers.
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)
