"""Clean streaming rows and load them into one wide table or the eight keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.incremental.merges import LiveTableSet
from orderloom.operators.cleaning import CleaningRules, clean
from orderloom.plans.sales import CLEANED_COLUMNS
from orderloom.plans.stored_rules import resolve_and_save_rules
from orderloom.schema import BATCH_METADATA_COLUMNS, to_ddl
from orderloom.sources.files import join_uri, resolve_uri
from orderloom.sources.formats import read_or_empty
from orderloom.sources.scratch import staged
from orderloom.streaming.runner import (
    is_compaction_due,
    build_checkpointed_writer,
    start_foreach_batch,
)


def start_cleaning(
    stream_df: DataFrame,
    root: str,
    every: str | None = None,
    rules: CleaningRules | None = None,
) -> StreamingQuery:
    """Append cleaned rows to `<root>/cleaned`; the file sink's log ensures exactly-once writes."""
    rules = resolve_and_save_rules(stream_df.sparkSession, root, rules)
    writer = build_checkpointed_writer(clean(stream_df, rules), root, every)
    return writer.start(
        resolve_uri(join_uri(root, "cleaned")), "parquet", compression="snappy"
    )


def read_cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Return the rows that `start_cleaning` has appended so far."""
    schema = to_ddl({**BATCH_METADATA_COLUMNS, **CLEANED_COLUMNS})
    return read_or_empty(spark, join_uri(root, "cleaned"), schema)


def start_table_set(
    raw: DataFrame,
    root: str,
    every: str | None = None,
    rules: CleaningRules | None = None,
) -> StreamingQuery:
    """Start a query that maintains a `LiveTableSet` at `root` from extract or increment rows.

    Micro-batches are only appended to each table; existing rows are read when compaction is due.
    """

    def process_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
        tables = LiveTableSet.stored_at(df.sparkSession, root)
        with staged(df) as cleaned_df:
            tables.append(cleaned_df, micro_batch_id)
        if is_compaction_due(micro_batch_id):
            tables.compact()

    rules = resolve_and_save_rules(raw.sparkSession, root, rules)
    return start_foreach_batch(clean(raw, rules), process_micro_batch, root, every)
