"""Helpers for reading a corpus, building document keys and filtering documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from orderloom.operators.joins import broadcast_if_small, skew_aware_join
from orderloom.schema import quoted, make_unique_column_name
from orderloom.session import scale_shuffle_partitions
from orderloom.sources.datasets import dataset_uri
from orderloom.sources.files import Location
from orderloom.sources.formats import read_table


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a table from `data_dir` and scale the session's shuffle partitions to its size."""
    uri = dataset_uri(data_dir, table)
    scale_shuffle_partitions(spark, Location(spark, uri).total_bytes())
    return read_table(spark, uri)


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD, so that Python can decode it."""
    return make_valid_utf8(text_or_empty()).alias("text")


def doc_key() -> Column:
    """Build a join key from the document id and a hash of its text.

    Structs with null fields compare equal, so rows with null or duplicate ids can also be joined.
    Rows share a key only if both their id and text match.
    """
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash")).alias(
        "doc_key"
    )


def filter_by_verdicts(
    docs: DataFrame, verdicts: DataFrame, once: bool = False
) -> DataFrame:
    """Return the documents marked as kept in `verdicts`, preserving all columns.

    `verdicts` has a `doc_key` and a `kept` flag for each row. With `once`, kept rows are also
    deduplicated by key. Texts are shuffled only if there are too many dropped keys to broadcast.
    """
    join_key = make_unique_column_name(docs.columns, "key")
    verdicts = verdicts.select(col("doc_key").alias(join_key), "kept")
    verdicts_by_key = verdicts.groupBy(join_key).agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    is_affected = ~col("kept") | (lit(once) & (col("rows") > 1))
    affected_keys = broadcast_if_small(verdicts_by_key.filter(is_affected).drop("rows"))

    def join_docs(keys: DataFrame, how: str) -> DataFrame:
        return skew_aware_join(
            docs.withColumn(join_key, doc_key()),
            keys,
            join_key,
            how,
            keys_like=verdicts,
        )

    retained_docs = join_docs(affected_keys, "left_anti")
    duplicate_keys = affected_keys.filter("kept")
    if once and duplicate_keys.count():
        retained_docs = retained_docs.unionByName(
            join_docs(duplicate_keys, "left_semi").dropDuplicates([join_key])
        )
    return retained_docs.select(*map(quoted, docs.columns))
