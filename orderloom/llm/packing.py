"""Pack documents into as few training sequences as possible, splitting only oversized documents.

The search uses only lengths. They are hash-partitioned into groups of a fixed target size, so all
groups have a similar length distribution and task size is independent of corpus size. Each group is
packed by `bin_completion`. Partially filled sequences are then regrouped and repacked, to recover
the packing efficiency lost by partitioning.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    struct,
    when,
    xxhash64,
)

from orderloom.llm.arrays import (
    to_binary_array,
    blocks,
    flatten_ids,
    lengths_to_offsets,
)
from orderloom.llm.bin_completion import repack
from orderloom.llm.documents import doc_id, valid_utf8_text
from orderloom.llm.tokenizing import DocumentEncoder, read_tokenizer
from orderloom.operators.tables import union_by_name
from orderloom.sources.scratch import checkpoint, spilled

_PLAN_SCHEMA = "item long, length long, sequence_id long, offset long, room long"


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize documents, append `end_id`, and split them into pieces of at most `capacity` tokens.

    Returns `doc_id`, a zero-based `piece` index, and the piece's `start` in the document, `length`
    and `ids`. Null or empty text yields one piece containing only `end_id`. Null ids and duplicate
    rows are preserved.
    """
    tokenizer_definition = read_tokenizer(tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = DocumentEncoder(tokenizer_definition, end_id)
        for block in blocks(batches):
            tokens, offsets = flatten_ids(encode(block["text"]))
            piece_counts = -(-np.diff(offsets) // capacity)
            row_indices = np.arange(len(block)).repeat(piece_counts)
            piece_indices = (
                np.arange(len(row_indices))
                - lengths_to_offsets(piece_counts)[row_indices]
            )
            piece_offsets = np.append(
                offsets[row_indices] + piece_indices * capacity, len(tokens)
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_array(tokens, piece_offsets),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(doc_id(), valid_utf8_text()).mapInArrow(chunk_batches, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int, group_size: int = 4096, steps_per_piece: int = 32
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, contiguous from 0.

    Each piece must have a `length` between 1 and `capacity`. Other columns are preserved, but any
    existing `sequence_id` or `offset` is replaced. Every row, including duplicates, is assigned
    exactly once, and pieces of equal length are interchangeable. Empty input returns no rows. Each
    group's search is limited to `steps_per_piece` steps per piece and is never worse than best fit.
    """
    payload = pieces.drop("sequence_id", "offset")
    indexed = payload.select(
        monotonically_increasing_id().alias("item"), struct("*").alias("piece")
    )
    # Materialize the generated ids so that they stay stable across task retries.
    indexed = spilled(indexed)
    items = indexed.select("item", col("piece.length").cast("long").alias("length"))
    plan = _plan_packing(items, capacity, group_size, steps_per_piece)
    return indexed.join(plan, "item").select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each `sequence_id` with its `ids`, and the `doc_ids` and `lengths` of its pieces."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            ids.alias("ids"),
        )
    )


def _plan_packing(
    items: DataFrame, capacity: int, group_size: int, steps_per_piece: int
) -> DataFrame:
    """Start with one sequence per item and repack unfilled sequences until the gains level off."""

    def repack_group(group: pa.Table) -> pa.Table:
        return _repack_group(group, capacity, steps_per_piece * len(group))

    is_valid_length = col("length").between(1, capacity)
    length = when(is_valid_length, col("length")).otherwise(
        raise_error("A piece does not fit")
    )
    plan = items.withColumns(
        {
            "sequence_id": col("item"),
            "offset": lit(0).cast("long"),
            "room": capacity - length,
        }
    )
    full_sequences, prev_group_count = [], None
    while prev_group_count != 1:
        unfilled = plan.filter("room > 0")
        group_count = -(-unfilled.count() // group_size)
        if (
            group_count == 0
            or prev_group_count
            and group_count > 0.8 * prev_group_count
        ):
            break
        group_id = pmod(xxhash64("sequence_id", lit(len(full_sequences))), group_count)
        full_sequences.append(plan.filter("room = 0"))
        grouped = unfilled.withColumn("group", group_id).groupBy("group")
        plan = checkpoint(grouped.applyInArrow(repack_group, _PLAN_SCHEMA))
        prev_group_count = group_count
    return union_by_name([*full_sequences, plan]).select(
        "item", "sequence_id", "offset"
    )


def _repack_group(group: pa.Table, capacity: int, max_steps: int) -> pa.Table:
    """Repack a group of whole sequences, using each new sequence's first item as its id."""
    columns = group.sort_by("item").to_pydict()
    lengths_by_sequence = defaultdict(list)
    items_by_length = defaultdict(list)
    for item, length, sequence_id in zip(
        columns["item"], columns["length"], columns["sequence_id"]
    ):
        lengths_by_sequence[sequence_id].append(length)
        items_by_length[length].append(item)
    rows = []
    for lengths in repack(list(lengths_by_sequence.values()), capacity, max_steps):
        sequence_id = items_by_length[lengths[0]][-1]
        offset = 0
        free_space = capacity - sum(lengths)
        for length in lengths:
            rows.append(
                (items_by_length[length].pop(), length, sequence_id, offset, free_space)
            )
            offset += length
    return pa.table(
        list(zip(*rows)), names=["item", "length", "sequence_id", "offset", "room"]
    )
