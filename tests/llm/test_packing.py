"""Tests that sequence packing is valid and complete, and matches brute force on small inputs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from orderloom.llm import queries
from orderloom.llm.arrays import ids_to_bytes
from orderloom.llm.bin_completion import best_fit_decreasing, lower_bound, repack
from orderloom.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from orderloom.llm.vocabulary import resolve_tokenizer_path
from orderloom.session import create_report_df
from tests.llm.corpora import (
    Rows,
    corpus,
    sort_rows,
    make_edge_case_rows,
    load_sample_rows,
)

TOKENIZER = resolve_tokenizer_path("word_bpe_49k.json")


def min_bin_count(lengths: list[int], capacity: int) -> int:
    """Return the optimal bin count using dynamic programming over subsets of the items."""
    best = [(1, 0)]
    for mask in range(1, 1 << len(lengths)):
        candidates = [
            (*best[mask ^ 1 << n], size)
            for n, size in enumerate(lengths)
            if mask >> n & 1
        ]
        best.append(
            min(
                (b, u + s) if u + s <= capacity else (b + 1, s)
                for b, u, s in candidates
            )
        )
    return best[-1][0]


def expected_chunks(rows: Rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(TOKENIZER)
    chunks = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            chunks.append(
                (doc_id, chunk_index, start, len(chunk), ids_to_bytes(*chunk))
            )
    return sort_rows(chunks)


def validate_sequences(packed_rows: list, capacity: int) -> dict[int, list]:
    """Group chunks by sequence, asserting that they are contiguous and fit within `capacity`."""
    sequences = defaultdict(list)
    for chunk in sorted(packed_rows, key=lambda chunk: chunk.offset):
        sequence = sequences[chunk.sequence_id]
        assert (
            chunk.offset
            == sum(prev.length for prev in sequence)
            <= capacity - chunk.length
        )
        sequence.append(chunk)
    return sequences


def test_repack_is_optimal_and_can_beat_best_fit():
    rng, num_improved = random.Random(1), 0
    for case in range(600):
        min_length, max_length = [(1, 100), (20, 50), (15, 40)][case % 3]
        lengths = [
            rng.randint(min_length, max_length) for _ in range(rng.randint(1, 11))
        ]
        bins = repack([[length] for length in lengths], 100, max_steps=10**6)
        assert Counter(sum(bins, [])) == Counter(lengths) and max(map(sum, bins)) <= 100
        assert lower_bound(lengths, 100) <= len(bins) == min_bin_count(lengths, 100)
        num_improved += len(bins) < len(best_fit_decreasing(lengths, 100))
    assert num_improved >= 10


@pytest.mark.parametrize("steps", [0, 1, 5, 50, 500, 5000])
def test_step_limited_repack_is_valid_and_no_worse_than_best_fit(steps):
    rng = random.Random(steps)
    for _ in range(30):
        lengths = [rng.randint(15, 50) for _ in range(90)]
        bins = repack([[length] for length in lengths], 100, steps)
        assert Counter(sum(bins, [])) == Counter(lengths) and max(map(sum, bins)) <= 100
        assert len(bins) <= len(best_fit_decreasing(lengths, 100))


def test_grouped_packing_is_close_to_global_best_fit(spark):
    rng = random.Random(1)
    lengths = [
        rng.choice([37, rng.randint(1, 120), rng.randint(1, 256)]) for _ in range(6000)
    ]
    chunks_df = create_report_df(spark, enumerate(lengths), "item long, length int")
    packed_rows = pack_pieces(chunks_df, 256, group_size=300).collect()
    assert sort_rows(chunk[:2] for chunk in packed_rows) == list(enumerate(lengths))
    assert len(validate_sequences(packed_rows, 256)) <= 1.002 * len(
        best_fit_decreasing(lengths, 256)
    )


def test_edge_case_rows_are_chunked_packed_and_assembled(spark):
    packed_df = pack_pieces(
        tokenize_and_chunk(corpus(spark, make_edge_case_rows()), TOKENIZER, 1, 300), 300
    )
    packed_rows = packed_df.collect()
    assert sort_rows(chunk[:5] for chunk in packed_rows) == expected_chunks(
        make_edge_case_rows(), 300
    )
    expected = {
        sequence_id: (
            [chunk.doc_id for chunk in chunks],
            b"".join(chunk.ids for chunk in chunks),
        )
        for sequence_id, chunks in validate_sequences(packed_rows, 300).items()
    }
    sequences = assemble_sequences(packed_df).collect()
    assert {row.sequence_id: (row.doc_ids, row.ids) for row in sequences} == expected
    assert queries.build_packing_plan(corpus(spark, [])).count() == 0


@pytest.mark.parametrize("length", [None, 0, 11])
def test_raises_on_invalid_chunk_length(spark, length):
    with pytest.raises(Exception, match="does not fit"):
        pack_pieces(create_report_df(spark, [(length,), (3,)], "length int"), 10)


def test_query_reaches_sequence_count_lower_bound(spark, data_dirs):
    packed_rows = queries.packed_pieces(spark, data_dirs["sample"]).collect()
    expected = expected_chunks(load_sample_rows(data_dirs["sample"]), 4096)
    assert sort_rows(row[:5] for row in packed_rows) == [
        (*row[:4], crc32(row[4])) for row in expected
    ]
    assert len(validate_sequences(packed_rows, 4096)) == lower_bound(
        [row.length for row in packed_rows], 4096
    )
