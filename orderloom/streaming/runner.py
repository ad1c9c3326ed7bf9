"""Read file streams and start streaming queries that resume from their checkpoints."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderloom.schema import INCREMENT_COLUMNS, to_ddl
from orderloom.session import configure, settings, get_shuffle_partitions
from orderloom.sources.files import join_uri, resolve_uri
from orderloom.sources.formats import read_table, store

# Number of micro-batches that a job appends before compacting them into its tables.
PIECES_PER_COMPACTION = 64

# By default, Spark skips files with a timestamp more than a week older than the newest file's.
ANY_FILE_AGE = {"maxFileAge": "36500d"}

_STORE = "spark.sql.streaming.stateStore"
# Keep keyed state on disk so that it can exceed memory. Session settings override these defaults.
_STATE_DEFAULTS = {
    f"{_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STORE}.rocksdb.maxMemoryUsageMB": "128",
    f"{_STORE}.rocksdb.allowFAllocate": "false",
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession,
    uri: str,
    columns: Mapping[str, str] = INCREMENT_COLUMNS,
    **options: object,
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first, with an explicit schema.

    Options are forwarded to Spark's file source; `maxBytesPerTrigger` limits the micro-batch size.
    """
    source_options = {
        name: value for name, value in options.items() if value is not None
    }
    reader = configure(spark).readStream.options(**ANY_FILE_AGE)
    return reader.load(resolve_uri(uri), "parquet", to_ddl(columns), **source_options)


def build_checkpointed_writer(
    stream_df: DataFrame, root: str, every: str | None
) -> DataStreamWriter:
    """Return a stream writer that checkpoints under the job's output `root`.

    `every` is the trigger interval, such as "5 minutes". If it is None, the query processes all
    available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_uri = resolve_uri(join_uri(root, "progress"))
    return stream_df.writeStream.trigger(**trigger).option(
        "checkpointLocation", checkpoint_uri
    )


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager:
    """Default to RocksDB state stores, one per shuffle partition, for queries started in the block."""
    shuffle_conf = {"spark.sql.shuffle.partitions": get_shuffle_partitions(spark)}
    defaults = {
        k: value
        for k, value in _STATE_DEFAULTS.items()
        if spark.conf.get(k, None) is None
    }
    return settings(spark, defaults | shuffle_conf)


def is_compaction_due(piece_no: int) -> bool:
    return (piece_no + 1) % PIECES_PER_COMPACTION == 0


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    root: str,
    every: str | None,
) -> StreamingQuery:
    """Call `handler` with each micro-batch and its ID. A restart may replay the last one."""

    def run_handler(df: DataFrame, piece_no: int) -> None:
        configure(df.sparkSession)
        handler(df, piece_no)

    return (
        build_checkpointed_writer(stream_df, root, every)
        .outputMode("update")
        .foreachBatch(run_handler)
        .start()
    )


def log_micro_batch(
    df: DataFrame, uri: str, piece_no: int
) -> tuple[DataFrame, DataFrame]:
    """Write a micro-batch to the log, overwriting any prior attempt; return it and the full log."""
    stored_df = store(df, join_uri(uri, f"piece_no={piece_no}"))
    return stored_df, read_table(df.sparkSession, uri, schema=df.schema)
