"""Store a tokenized corpus as wavelet matrices and query it without decoding them.

A store has three folders. `shards` holds one single-row, zstd-compressed Parquet file per shard,
containing its documents, alphabet and bit planes. `directory` lists these files with their token
ranges, and `parts` records the starting token offset of each range partition. Spark writes and
commits all files, so the store can live on any shared storage and a failed task leaves no partial
output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, xxhash64

from orderloom.llm.arrays import (
    to_binary_array,
    blocks,
    flatten_ids,
    lengths_to_offsets,
    iter_bounded_spans,
)
from orderloom.llm.documents import doc_id, valid_utf8_text
from orderloom.llm.tokenizing import DocumentEncoder, read_tokenizer
from orderloom.llm.wavelet import WaveletMatrix
from orderloom.operators.joins import broadcast_if_small
from orderloom.session import estimate_size_bytes, get_shuffle_partitions
from orderloom.sources.files import join_uri, resolve_uri
from orderloom.sources.formats import read_table, store, write_table

_SHARD_SCHEMA = (
    "part int, tokens_before long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "alphabet binary, planes binary"
)
_TOKEN_POSITION_SCHEMA = "token_id long, position long, doc_id long, offset long"
# Reading one shard at a time bounds a task's memory.
_SHARD_WRITE_OPTIONS = {
    "maxRecordsPerFile": 1,
    "compression": "zstd",
    "parquet.enable.dictionary": False,
}
_RESULT_BATCH_ROWS = 2**16
# Each task caches its tokenized words, which needs roughly this much input to pay off.
_RANGE_BYTES = 32 * 2**20


@dataclass(frozen=True)
class Shard:
    """A run of consecutive documents; `start` and `doc_starts` are corpus-wide token offsets."""

    start: int
    doc_ids: pa.Array
    doc_starts: np.ndarray
    matrix: WaveletMatrix

    def locate(self, positions: np.ndarray) -> dict[str, object]:
        """Map corpus positions in this shard to document ids and offsets within those documents."""
        doc_indices = np.searchsorted(self.doc_starts, positions, "right") - 1
        offsets = positions - self.doc_starts[doc_indices]
        return {
            "position": positions,
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": offsets,
        }


@dataclass(frozen=True)
class TokenStore:
    """Query interface for a folder written by `write_token_store`."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Return each `doc_id` with its `start` in the corpus, its `n_tokens` and its `ids`."""

        def decode_documents(shard: Shard) -> Iterator[dict]:
            yield {
                "doc_id": shard.doc_ids,
                "start": shard.doc_starts[:-1],
                "n_tokens": np.diff(shard.doc_starts),
                "ids": to_binary_array(
                    shard.matrix.tokens(), shard.doc_starts - shard.start
                ),
            }

        return self._ask(
            decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: Iterable[int]) -> DataFrame:
        """Return the `token_id` at each corpus position, omitting out-of-range positions.

        Only shards that contain a requested position are read.
        """
        sorted_positions = np.unique(np.fromiter(positions, np.int64))

        def look_up_tokens(shard: Shard) -> Iterator[dict]:
            shard_positions = sorted_positions[
                slice(*np.searchsorted(sorted_positions, shard.doc_starts[[0, -1]]))
            ]
            tokens = shard.matrix.access(shard_positions - shard.start).astype(np.int64)
            yield {"token_id": tokens, **shard.locate(shard_positions)}

        return self._ask(
            look_up_tokens,
            _TOKEN_POSITION_SCHEMA,
            self._shards_holding(sorted_positions),
        )

    def counts(self, token_ids: Iterable[int]) -> DataFrame:
        """Count the `occurrences` of each token id, using two rank queries per bit plane and shard."""
        unique_ids = sorted(set(token_ids))

        def count_occurrences(shard: Shard) -> Iterator[dict]:
            token_counts = np.fromiter(map(shard.matrix.count, unique_ids), np.int64)
            yield {
                "token_id": np.array(unique_ids, np.int64),
                "occurrences": token_counts,
            }

        shard_counts = self._ask(count_occurrences, "token_id long, occurrences long")
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_ids: Iterable[int]) -> DataFrame:
        """Return every occurrence of the token ids, with its position, document and offset."""
        unique_ids = sorted(set(token_ids))

        def find_occurrences(shard: Shard) -> Iterator[dict]:
            for token_id in unique_ids:
                count = shard.matrix.count(token_id)
                for batch_start in range(0, count, _RESULT_BATCH_ROWS):
                    ranks = np.arange(
                        batch_start, min(batch_start + _RESULT_BATCH_ROWS, count)
                    )
                    positions = shard.start + shard.matrix.select(token_id, ranks)
                    yield {
                        "token_id": np.full(len(positions), token_id),
                        **shard.locate(positions),
                    }

        return self._ask(find_occurrences, _TOKEN_POSITION_SCHEMA)

    def _shards_holding(self, positions: np.ndarray) -> DataFrame:
        """Read the shards containing the sorted `positions`, collecting only their file names."""

        @arrow_udf("boolean")
        def contains_any_position(start: pa.Array, end: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(positions, start) < np.searchsorted(positions, end)
            )

        start = col("part_start") + col("tokens_before")
        directory = self._with_part_start(
            read_table(self.spark, join_uri(self.folder, "directory"))
        )
        file_rows = (
            directory.filter(contains_any_position(start, start + col("n_tokens")))
            .select("file")
            .collect()
        )
        paths = (
            resolve_uri(join_uri(self.folder, "shards", row.file)) for row in file_rows
        )
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(*paths)

    def _with_part_start(self, df: DataFrame) -> DataFrame:
        partition_offsets = read_table(self.spark, join_uri(self.folder, "parts"))
        return df.join(broadcast_if_small(partition_offsets), "part")

    def _ask(
        self,
        query_shard: Callable[[Shard], Iterator[dict]],
        schema: str,
        shards: DataFrame | None = None,
    ) -> DataFrame:
        def query_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield from map(
                        pa.record_batch, query_shard(_deserialize_shard(row))
                    )

        shards = _read_shards(self.spark, self.folder) if shards is None else shards
        return self._with_part_start(shards).mapInArrow(query_partition, schema)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    max_shard_tokens: int = 2**21,
) -> TokenStore:
    """Tokenize documents, append `end_id` to each, and store them in ascending `doc_id` order.

    The folder must not already contain a store. A shard holds whole documents totalling at most
    `max_shard_tokens` tokens, or a single longer document. A null or empty text is stored as just
    `end_id`. Null ids sort first, ties are broken by text hash, and duplicate rows are all stored.
    Empty input produces an empty store.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_path)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = DocumentEncoder(tokenizer_json, end_id)
        tokens_before = 0
        encoded_batches = (
            block.set_column(1, "ids", encode(block["text"]))
            for block in blocks(batches)
        )
        for documents in _batch_into_shards(encoded_batches, max_shard_tokens):
            yield (shard := _serialize_shard(documents, tokens_before))
            tokens_before += shard["n_tokens"][0].as_py()

    texts = docs.select(doc_id(), valid_utf8_text())
    sort_keys = ("doc_id", xxhash64("text"))
    target_partitions = max(
        estimate_size_bytes(docs) // _RANGE_BYTES, spark.sparkContext.defaultParallelism
    )
    partitioned = texts.repartitionByRange(
        min(target_partitions, get_shuffle_partitions(spark)), *sort_keys
    )
    shards = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        build_shards, _SHARD_SCHEMA
    )
    write_table(
        shards, join_uri(folder, "shards"), mode="error", **_SHARD_WRITE_OPTIONS
    )

    directory_columns = (
        "_metadata.file_name AS file",
        "part",
        "tokens_before",
        "n_tokens",
    )
    directory = store(
        _read_shards(spark, folder).selectExpr(*directory_columns),
        join_uri(folder, "directory"),
    )
    # The unpartitioned window is small: it has one row per task that wrote shards.
    partition_sizes = directory.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    write_table(
        partition_sizes.select("part", part_start.alias("part_start")),
        join_uri(folder, "parts"),
    )
    return TokenStore(spark, folder)


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, join_uri(folder, "shards"), schema=_SHARD_SCHEMA)


def _batch_into_shards(
    encoded_batches: Iterable[pa.RecordBatch], max_shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a stream of encoded documents into one batch per shard."""
    pending = []
    for batch in encoded_batches:
        batch = pa.concat_batches([*pending, batch])
        *full_spans, (remainder_start, _) = iter_bounded_spans(
            flatten_ids(batch["ids"])[1], max_shard_tokens
        )
        yield from (batch[start:stop] for start, stop in full_spans)
        pending = [batch[remainder_start:]]
    yield from pending


def _serialize_shard(documents: pa.RecordBatch, tokens_before: int) -> pa.RecordBatch:
    tokens, offsets = flatten_ids(documents["ids"])
    matrix = WaveletMatrix.build(tokens)
    return pa.record_batch(
        {
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "tokens_before": [tokens_before],
            "n_tokens": [matrix.length],
            "doc_ids": pa.ListArray.from_arrays(
                [0, len(documents)], documents["doc_id"]
            ),
            "doc_lengths": [np.diff(offsets)],
            "alphabet": [matrix.alphabet.tobytes()],
            "planes": [matrix.planes.tobytes()],
        }
    )


def _deserialize_shard(row: pa.StructScalar) -> Shard:
    start = row["part_start"].as_py() + row["tokens_before"].as_py()
    matrix_fields = (row[name].as_py() for name in ("n_tokens", "alphabet", "planes"))
    doc_starts = start + lengths_to_offsets(row["doc_lengths"].values.to_numpy())
    return Shard(
        start,
        row["doc_ids"].values,
        doc_starts,
        WaveletMatrix.from_bytes(*matrix_fields),
    )
