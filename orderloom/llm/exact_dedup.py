"""Exact deduplication with stateful streaming, using only DataFrame functions.

Texts are duplicates if they are identical after lower-casing A-Z. Incoming Parquet rows are hashed
to digests. For each digest, RocksDB stores the row count and the id and locator (file and row) of
both the first-seen row (the *anchor*) and the canonical row. The state never expires and holds no
text. When a row matches an entry, it and the anchor are fetched by locator and compared byte by
byte, so a hash collision cannot merge different texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    length,
    lit,
    regexp_replace,
    sha2,
    struct,
    translate,
    unhex,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from orderloom.llm.documents import doc_id, doc_key, filter_by_verdicts, text_or_empty
from orderloom.operators.joins import broadcast_if_small, skew_aware_join
from orderloom.session import configure
from orderloom.sources.files import Location, join_uri
from orderloom.sources.formats import write_table
from orderloom.sources.scratch import checkpoint, shared_folder, staged
from orderloom.streaming.runner import ANY_FILE_AGE, use_rocksdb_state_store

_SOURCE_SCHEMA = "doc_id long, text string"
_INCOMING_SCHEMA = (
    "digest binary, doc_key struct<doc_id: long, text_hash: long>, "
    "locator struct<file: string, row: long>, arrived timestamp"
)
_VERIFIED_SCHEMA = f"{_INCOMING_SCHEMA}, variant binary"
_INDEX_ENTRY_SCHEMA = (
    "digest binary, keeper struct<doc_id: long, locator: struct<file: string, row: long>>, "
    "copies long"
)


def normalized_bytes() -> Column:
    return translate(text_or_empty(), ascii_uppercase, ascii_lowercase).cast("binary")


def sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


@dataclass(frozen=True)
class DuplicateIndex:
    """An incremental index of the duplicates in the Parquet files at `source`, stored in `folder`.

    The source is append-only: files may be added at any time but must not change afterwards, since
    the state references their rows. Each micro-batch reads at most `files_per_batch` new files.
    """

    spark: SparkSession
    source: str
    folder: str
    digest: Callable[[Column], Column] = sha256
    files_per_batch: int = 10_000

    def catch_up(self) -> DuplicateIndex:
        """Ingest the files added since the last call. Safe to retry after a failure."""
        source_stream = (
            configure(self.spark)
            .readStream.schema(_SOURCE_SCHEMA)
            .options(maxFilesPerTrigger=self.files_per_batch, **ANY_FILE_AGE)
            .parquet(_to_literal_glob(Location(self.spark, self.source).uri))
        )
        digest = self.digest(normalized_bytes()).alias("digest")
        ingested_at = current_timestamp().alias("arrived")
        hashed = source_stream.select(digest, doc_key(), _row_locator(), ingested_at)
        self._run(hashed.writeStream.option("path", self._path("arrivals")), "arrivals")

        incoming = self.spark.readStream.schema(_INCOMING_SCHEMA).parquet(
            self._path("arrivals")
        )
        id_columns = ("doc_key.doc_id", "locator")
        entries = incoming.groupBy("digest").agg(
            F.min(struct("arrived", *id_columns)).alias("anchor"),
            F.max(struct(*id_columns)).alias("keeper"),
            count("*").alias("copies"),
        )
        changes = entries.unionByName(incoming, allowMissingColumns=True)
        self._run(
            changes.writeStream.outputMode("update").foreachBatch(self._record), "state"
        )
        return self

    def verdicts(self) -> DataFrame:
        """Return `doc_key`, `doc_id`, `keep_id`, `group_size`, `kept` and `digest` for each row.

        In each duplicate group, the row with the largest id is kept; null and empty texts form one
        group. Null ids rank lowest, and ties go to the last row in file order. The result does not
        depend on ingestion order or batching. Empty input returns no rows.
        """
        verified = self._read("checked", _VERIFIED_SCHEMA)
        entries = self._read("entries", _INDEX_ENTRY_SCHEMA)
        groups = entries.groupBy("digest").agg(
            lit(b"").alias("variant"),
            F.max("keeper").alias("keeper"),
            F.max("copies").alias("copies"),
        )
        colliding_digests = verified.filter(length("variant") > 0).select("digest")
        if colliding_digests.count():
            colliding_rows = skew_aware_join(
                verified, colliding_digests.distinct(), "digest", "left_semi"
            )
            variant_groups = colliding_rows.groupBy("digest", "variant").agg(
                F.max(struct("doc_key.doc_id", "locator")).alias("keeper"),
                count("*").alias("copies"),
            )
            groups = groups.join(
                colliding_digests.distinct(), "digest", "left_anti"
            ).unionByName(variant_groups)
        return skew_aware_join(verified, groups, ["digest", "variant"]).select(
            "doc_key",
            "doc_key.doc_id",
            col("keeper.doc_id").alias("keep_id"),
            col("copies").alias("group_size"),
            (col("locator") == col("keeper.locator")).alias("kept"),
            "digest",
        )

    def _record(self, changes: DataFrame, batch_id: int) -> None:
        """Verify a micro-batch's digest matches and write the result, overwriting earlier attempts.

        `variant` is empty if a row matches its anchor, and otherwise holds the row's own bytes.
        """
        with staged(changes) as staged_changes:
            entries = staged_changes.filter("copies IS NOT NULL")
            incoming = staged_changes.filter("copies IS NULL").drop(
                "anchor", "keeper", "copies"
            )
            anchors = entries.filter("copies > 1").select("digest", "anchor.locator")
            digest_matches = skew_aware_join(
                incoming, anchors.select("digest"), "digest", "left_semi"
            )
            locators = (
                digest_matches.select(
                    "digest", "locator", lit(False).alias("is_anchor")
                )
                .unionByName(anchors.withColumn("is_anchor", lit(True)))
                .groupBy("digest", "locator")
                .agg(F.max("is_anchor").alias("is_anchor"))
            )
            with staged(_with_content(checkpoint(locators))) as fetched:
                anchor_contents = fetched.filter("is_anchor").selectExpr(
                    "digest", "content AS original"
                )
                pairs = skew_aware_join(
                    fetched.filter("NOT is_anchor"), anchor_contents, "digest"
                )
                collisions = pairs.filter("content != original").select(
                    "locator", concat(lit(b"="), "content").alias("variant")
                )
                verified = incoming.join(
                    broadcast_if_small(collisions), "locator", "left"
                )
                verified = verified.withColumn("variant", coalesce("variant", lit(b"")))
                write_table(verified, self._path("checked", f"batch={batch_id}"))
            write_table(
                entries.select("digest", "keeper", "copies"),
                self._path("entries", f"batch={batch_id}"),
            )

    def _run(self, writer: DataStreamWriter, name: str) -> None:
        writer = writer.option("checkpointLocation", self._path("progress", name))
        with use_rocksdb_state_store(self.spark):
            query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _read(self, name: str, schema: str) -> DataFrame:
        exists = Location(self.spark, self._path(name)).exists()
        paths = [self._path(name)] if exists else []
        return self.spark.read.schema(schema).parquet(*paths).drop("batch")

    def _path(self, *names: str) -> str:
        return join_uri(self.folder, *names)


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return `DuplicateIndex.verdicts` for a batch DataFrame by streaming a temporary copy."""
    spark = docs.sparkSession
    with Location(spark, shared_folder(spark)).temporary_folder() as temp_dir:
        source = join_uri(temp_dir, "documents")
        write_table(docs.select(doc_id(), text_or_empty().alias("text")), source)
        index = DuplicateIndex(spark, source, join_uri(temp_dir, "index"))
        return checkpoint(index.catch_up().verdicts())


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by normalized text, preserving all columns."""
    return filter_by_verdicts(docs, find_exact_duplicates(docs), once=True)


def _row_locator() -> Column:
    # Normalize URIs without an authority, which streaming and batch reads format differently.
    file_uri = regexp_replace("_metadata.file_path", "^([^:/]+):///", "$1:/")
    return struct(
        file_uri.alias("file"), col("_metadata.row_index").alias("row")
    ).alias("locator")


def _with_content(locators: DataFrame) -> DataFrame:
    """Add the normalized `content` for each locator, reading only the referenced files."""
    files = [row.file for row in locators.select("locator.file").distinct().collect()]
    source_rows = locators.sparkSession.read.schema(_SOURCE_SCHEMA).parquet(
        *(_escape_glob(unquote(f)) for f in files)
    )
    source_rows = source_rows.select(_row_locator(), "text").withColumn(
        "place", xxhash64("locator")
    )
    locator_hashes = broadcast_if_small(
        locators.select(xxhash64("locator").alias("place"))
    )
    matched_rows = source_rows.join(locator_hashes, "place", "left_semi").join(
        locators, "locator"
    )
    return matched_rows.select(*locators.columns, normalized_bytes().alias("content"))


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _to_literal_glob(uri: str) -> str:
    """Return a glob matching only this path; a stream cannot otherwise read a single file."""
    parent, _, name = uri.rpartition("/")
    return f"{parent}/{{{name}}}"
