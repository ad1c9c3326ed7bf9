"""Split CSV files into records using multiple tasks per file, with support for multiline fields.

Spark's `multiLine` reader assigns a whole file to one task, because a task that starts mid-file
cannot know whether it is inside a quoted field. Here Spark reads plain lines in blocks, and each
task assembles its own lines into records. For multi-block files, a shuffle-free first pass
summarizes how each block starts and ends. Only records that cross a block boundary are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    decode,
    encode,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from orderloom.operators.joins import broadcast_if_small
from orderloom.session import block_bytes, create_report_df
from orderloom.sources.csv_lines import Dialect, Lines
from orderloom.sources.formats import read_table
from orderloom.sources.scratch import checkpoint

# Converts a file URI, its header and a batch of its records into output rows.
Converter = Callable[[str, bytes, pa.Array], pa.RecordBatch]

_UNSPLITTABLE_PATTERN = r"\.(gz|gzip|zst|zstd|lz4|snappy|deflate)$"
# Sentinel block length for the lines of a record that crosses a block boundary.
_CROSS_BLOCK = -1
_FRAGMENT_SCHEMA = "file string, start long, piece int, owner long"
_BLOCK_SUMMARY_SCHEMA = (
    "file string, start long, length long, header binary, head_lines long, head_ends boolean, "
    "closes_head boolean, tail_starts array<long>, stays_open array<boolean>, pieces array<binary>"
)


class _Block(NamedTuple):
    file: str
    start: int
    length: int
    file_size: int


@dataclass
class _BlockBoundaries:
    """Headers of multi-block files, and per-block line ranges that exclude cross-block records."""

    block_bytes: int = 0
    headers: dict[str, bytes] = field(default_factory=dict)
    first_lines: dict[tuple[str, int], int] = field(default_factory=dict)
    stop_lines: dict[tuple[str, int], int] = field(default_factory=dict)
    late_closes: list[tuple[str, int]] = field(default_factory=list)

    def own_lines(self, block: _Block) -> range:
        if block.length == _CROSS_BLOCK:
            return range(2**62)
        expected_size = (
            self.block_bytes if block.file in self.headers else block.file_size
        )
        if block.start % expected_size or block.length != min(
            expected_size, block.file_size - block.start
        ):
            raise RuntimeError(
                f"The block size changed while {block.file} was being read"
            )
        first_line = self.first_lines.get(block[:2], int(block.start == 0))
        return range(first_line, self.stop_lines.get(block[:2], 2**62))


def read_records(
    spark: SparkSession, uri: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Read CSV files as rows of `record_id`, `file_uri`, `header_line` and `record_text`.

    Headers and blank lines are skipped. A line that opens a quote but does not start a valid record
    becomes its own record, so a malformed record never consumes the ones after it. A properly
    quoted multiline record larger than the dialect's `max_record_bytes` is an error.
    """

    def transcode_to_utf8(values: pa.Array) -> pa.Array:
        if "é".encode(dialect.encoding, "replace") == "é".encode():
            return values
        decoded = [
            value.decode(dialect.encoding, "replace") for value in values.to_pylist()
        ]
        return pa.array(decoded, pa.binary())

    def build_batch(file: str, header: bytes, records: pa.Array) -> pa.RecordBatch:
        (header_line,) = transcode_to_utf8(pa.array([header]))
        metadata_columns = (
            pa.repeat(value, len(records)) for value in (file, header_line)
        )
        return pa.record_batch(
            [*metadata_columns, transcode_to_utf8(records)],
            names=["file", "header", "record"],
        )

    schema = "file string, header binary, record binary"
    return map_records(
        spark, uri, dialect, build_batch, schema, recover=True
    ).selectExpr(
        "monotonically_increasing_id() AS record_id",
        "file AS file_uri",
        "string(header) AS header_line",
        "string(record) AS record_text",
    )


def read_first_header(spark: SparkSession, uri: str) -> bytes:
    """Return the header of one of the files without a full scan."""
    if header_row := _read_lines(spark, uri).filter("start = 0").first():
        return bytes(header_row.line).removesuffix(b"\r")
    raise FileNotFoundError(f"No CSV file with a header in {uri}")


def map_records(
    spark: SparkSession,
    uri: str,
    dialect: Dialect,
    convert: Converter,
    schema: str,
    recover: bool = False,
) -> DataFrame:
    """Convert records in the task that reads them. An unclosed quote raises unless `recover`."""
    lines, boundaries = _read_lines(spark, uri), _BlockBoundaries()
    if _has_split_file(spark, uri):
        boundaries, cross_block_lines = _resolve_block_boundaries(lines, dialect)
        if recover and boundaries.late_closes:
            raise _record_too_long_error(*boundaries.late_closes[0], dialect)
        lines = lines.union(cross_block_lines)

    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, chunks in _group_by_block(batches):
            line_range = boundaries.own_lines(block)
            first_chunk = next(chunks)
            header = boundaries.headers.get(
                block.file, first_chunk[0].as_py()
            ).removesuffix(b"\r")
            field_count = dialect.width(header) if recover else None
            for records in _split_block_into_records(
                block, chain([first_chunk], chunks), line_range, dialect, field_count
            ):
                yield convert(block.file, header, records)

    return lines.mapInArrow(convert_partition, schema)


def _read_lines(spark: SparkSession, uri: str) -> DataFrame:
    return read_table(spark, uri, "text", lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "_metadata.file_block_length AS length",
        "_metadata.file_size",
        "binary(value) AS line",
    )


def _has_split_file(spark: SparkSession, uri: str) -> bool:
    splittable_size = when(~col("path").rlike(_UNSPLITTABLE_PATTERN), col("length"))
    files = read_table(spark, uri, "binaryFile")
    file_count, total_bytes, max_bytes = files.agg(
        count("*"), F.sum("length"), F.max(splittable_size)
    ).first()
    return (max_bytes or 0) > block_bytes(spark, file_count, total_bytes or 0)


def _group_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[_Block, Iterator[pa.Array]]]:
    def iter_chunks() -> Iterator[tuple[_Block, pa.Array]]:
        for batch in batches:
            key_changes = [
                pc.not_equal(column[1:], column[:-1]) for column in batch.columns[:3]
            ]
            split_indices = [
                0,
                *(np.flatnonzero(np.any(key_changes, axis=0)) + 1),
                len(batch),
            ]
            for start, stop in zip(split_indices, split_indices[1:]):
                block = _Block(*(column[start].as_py() for column in batch.columns[:4]))
                yield block, batch["line"][start:stop]

    for block, group in groupby(iter_chunks(), lambda pair: pair[0]):
        yield block, (lines for _, lines in group)


def _split_block_into_records(
    block: _Block,
    chunks: Iterable[pa.Array],
    line_range: range,
    dialect: Dialect,
    field_count: int | None,
) -> Iterator[pa.Array]:
    """Yield the records in a block's `line_range`, buffering only an incomplete trailing record."""
    end_sentinel = pending_lines = pa.array([], pa.binary())
    lines_read, offset, stays_open = 0, block.start, False
    for chunk in chain(chunks, [end_sentinel]):
        start, stop = (
            max(line - lines_read, 0) for line in (line_range.start, line_range.stop)
        )
        lines = Lines(pa.concat_arrays([pending_lines, chunk[start:stop]]), dialect)
        record_bounds = lines.cut(is_final=chunk is end_sentinel, width=field_count)
        if record_bounds.unclosed and field_count is None:
            error_offset = offset + lines.offsets[record_bounds.unclosed[0]]
            raise ValueError(
                f"Malformed CSV record in {block.file} shortly after byte {error_offset}: a quote is not "
                f"closed properly within {dialect.max_record_bytes} bytes"
            )
        if record_bounds.closes_late or (stays_open and lines.closes_head()):
            raise _record_too_long_error(block.file, offset, dialect)
        stays_open = record_bounds.stays_open or (stays_open and not lines.head()[1])
        yield lines.records(record_bounds)
        pending_lines, lines_read = lines.lines[record_bounds.rest :], lines_read + len(
            chunk
        )
        offset += lines.offsets[record_bounds.rest]


def _record_too_long_error(file: str, offset: int, dialect: Dialect) -> ValueError:
    return ValueError(
        f"A CSV record in {file} that ends after byte {offset} is longer than "
        f"{dialect.max_record_bytes} bytes"
    )


def _resolve_block_boundaries(
    lines: DataFrame, dialect: Dialect
) -> tuple[_BlockBoundaries, DataFrame]:
    """Return the block boundaries of all split files, and the lines of cross-block records.

    The driver collects one small summary row per block, comparable to Spark's own task list.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, chunks in _group_by_block(batches):
            yield _summarize_block(
                block, Lines(pa.concat_arrays(list(chunks)), dialect)
            )

    summaries = checkpoint(
        lines.filter("length < file_size").mapInArrow(
            summarize_partition, _BLOCK_SUMMARY_SCHEMA
        )
    )
    size_summaries = summaries.withColumn(
        "pieces", transform("pieces", lambda text: F.length(text))
    )
    boundaries, fragments = _chain_blocks(
        sorted(size_summaries.collect()), dialect.max_record_bytes
    )
    fragments = create_report_df(lines.sparkSession, fragments, _FRAGMENT_SCHEMA)
    fragment_text = col("pieces")[col("piece")].alias("text")
    sorted_fragments = sort_array(collect_list(struct("start", fragment_text)))["text"]
    # ISO-8859-1 maps every byte to a character, so the decode/encode round trip is lossless.
    record_text = array_join(
        transform(sorted_fragments, lambda fragment: decode(fragment, "ISO-8859-1")),
        "\n",
    )
    return boundaries, (
        summaries.join(broadcast_if_small(fragments), ["file", "start"])
        .groupBy("file", "owner")
        .agg(split(record_text, "\n").alias("lines"))
        .selectExpr("file", "owner", f"{_CROSS_BLOCK}L", "0L", "explode(lines) AS line")
        .withColumn("line", encode("line", "ISO-8859-1"))
    )


def _summarize_block(block: _Block, lines: Lines) -> pa.RecordBatch:
    """Summarize a block's leading and trailing record fragments.

    The trailing fragment is computed for two cases: the block starts a new record, or it continues
    a record from the previous block.
    """
    head_lines, head_ends = lines.head()
    candidate_bounds = [
        lines.cut(first_line) for first_line in (int(block.start == 0), head_lines)
    ]
    tail_starts = [bounds.rest for bounds in candidate_bounds]
    summary = {
        **dict(zip(("file", "start", "length"), block)),
        "header": lines.text(0, int(block.start == 0)),
        "head_lines": head_lines,
        "head_ends": head_ends,
        "closes_head": lines.closes_head(),
        "tail_starts": tail_starts,
        "stays_open": [bounds.stays_open for bounds in candidate_bounds],
        "pieces": [
            lines.text(0, head_lines),
            *(lines.text(start, len(lines.lines)) for start in tail_starts),
        ],
    }
    return pa.RecordBatch.from_pylist([summary])


def _chain_blocks(
    blocks: Iterable[Row], max_record_bytes: int
) -> tuple[_BlockBoundaries, list[tuple]]:
    """Track records across blocks; return the boundaries and the fragments of completed records."""
    boundaries, fragments, open_record, record_bytes = _BlockBoundaries(), [], [], 0
    # True while an open record exceeds the size limit; its fragments are no longer tracked.
    stays_open = False
    for block in blocks:
        if block.start == 0:
            boundaries.block_bytes, boundaries.headers[block.file] = (
                block.length,
                bytes(block.header),
            )
            open_record, stays_open = [], False
        record_bytes += block.pieces[0]
        continues_record = bool(
            open_record and block.head_lines and record_bytes <= max_record_bytes
        )
        stays_open |= bool(open_record) and not continues_record
        if stays_open and block.closes_head:
            boundaries.late_closes.append(block[:2])
        stays_open = block.stays_open[continues_record] or (
            stays_open and not block.head_ends
        )
        if continues_record:
            open_record.append((block, 0))
            if not block.head_ends:
                continue
            (owner, tail_idx), *continuations = open_record
            boundaries.stop_lines[owner[:2]] = owner.tail_starts[tail_idx - 1]
            boundaries.first_lines.update(
                {summary[:2]: summary.head_lines for summary, _ in continuations}
            )
            fragments += [
                (*summary[:2], fragment_idx, owner.start)
                for summary, fragment_idx in open_record
            ]
        record_bytes = block.pieces[1 + continues_record]
        open_record = [(block, 1 + continues_record)] if record_bytes else []
    return boundaries, fragments
