"""Test wavelet matrix and token store queries against the raw token sequence."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer
from xxhash import xxh64_digest

from orderloom.llm import queries
from orderloom.llm.arrays import ids_to_bytes
from orderloom.llm.token_shards import write_token_store
from orderloom.llm.vocabulary import resolve_tokenizer_path
from orderloom.llm.wavelet import WaveletMatrix
from orderloom.session import settings
from tests.llm.corpora import (
    Rows,
    corpus,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)

TOKENIZER = resolve_tokenizer_path("byte_bpe_50k.json")


def expected_store_layout(rows: Rows) -> list[tuple]:
    """Return each document's ID, start offset and token IDs, in storage order."""

    def sort_key(row: tuple) -> tuple:
        text_hash = int.from_bytes(
            xxh64_digest((row[1] or "").encode(), 42), "big", signed=True
        )
        return row[0] is not None, row[0], text_hash

    tokenizer = Tokenizer.from_file(TOKENIZER)
    start = 0
    documents = []
    for doc_id, text in sorted(rows, key=sort_key):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        documents.append((doc_id, start, ids))
        start += len(ids)
    return documents


@pytest.mark.parametrize("length", [1, 64, 511, 512, 513, 70_000])
@pytest.mark.parametrize("alphabet", [1, 2, 3, 256, 257, 200_000])
def test_wavelet_matrix_queries_match_raw_sequence(length, alphabet):
    tokens = (
        np.random.default_rng(length).permutation(np.arange(length) * 7 % alphabet) + 5
    )
    original = WaveletMatrix.build(tokens)
    matrix = WaveletMatrix.from_bytes(
        length, original.alphabet.tobytes(), original.planes.tobytes()
    )
    assert np.array_equal(matrix.tokens(), tokens)
    assert np.array_equal(
        matrix.access(positions := np.arange(0, length, 7)), tokens[positions]
    )
    assert matrix.count(4) == 0
    for token in {*tokens[[0, length // 2, -1]].tolist()}:
        occurrences = np.flatnonzero(tokens == token)
        assert matrix.count(token) == len(occurrences)
        assert np.array_equal(
            matrix.rank(token, positions), np.searchsorted(occurrences, positions)
        )
        assert np.array_equal(
            matrix.select(token, np.arange(len(occurrences))), occurrences
        )


def test_store_writes_and_queries_edge_case_rows(spark, tmp_path):
    rows = make_edge_case_rows()
    documents = expected_store_layout(make_edge_case_rows())
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        store = write_token_store(corpus(spark, rows), str(tmp_path), TOKENIZER, 0, 500)
    shards = [pq.read_metadata(path) for path in tmp_path.glob("shards/*.parquet")]
    assert len(shards) > 8 and all(shard.num_rows == 1 for shard in shards)
    assert shards[0].row_group(0).column(0).compression == "ZSTD"
    expected = [
        (doc_id, start, len(ids), ids_to_bytes(*ids))
        for doc_id, start, ids in documents
    ]
    assert sort_rows(store.documents().collect()) == sort_rows(expected)

    tokens = [
        (token, start + offset, doc_id, offset)
        for doc_id, start, ids in documents
        for offset, token in enumerate(ids)
    ]
    positions = [*range(0, len(tokens), 97), len(tokens), -1]
    assert sort_rows(store.tokens_at(positions).collect()) == sort_rows(tokens[::97])
    query_tokens = [0, 13, 262, 50_000]
    occurrences = [entry for entry in tokens if entry[0] in query_tokens]
    assert sort_rows(store.occurrences(query_tokens).collect()) == sort_rows(
        occurrences
    )
    counts = {
        token: sum(entry[0] == token for entry in occurrences) for token in query_tokens
    }
    assert dict(store.counts(query_tokens).collect()) == counts


def test_token_lookup_skips_unrelated_shards(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id)) for doc_id in range(12)]
    store = write_token_store(corpus(spark, rows), str(tmp_path), TOKENIZER, 0, 1)
    # Corrupt every shard except the target, so reading any other shard fails.
    for path in tmp_path.glob("shards/*.parquet"):
        if pq.read_table(path)["doc_ids"].to_pylist() != [[7]]:
            path.write_text("damaged")
    _, start, ids = expected_store_layout(rows)[7]
    boundary_tokens = [
        (ids[offset], start + offset, 7, offset) for offset in (0, len(ids) - 1)
    ]
    assert sort_rows(
        store.tokens_at(entry[1] for entry in boundary_tokens).collect()
    ) == sort_rows(boundary_tokens)
    assert store.tokens_at([]).count() == 0


def test_empty_input_creates_empty_store_that_rejects_overwrite(spark, tmp_path):
    store = write_token_store(corpus(spark, []), str(tmp_path), TOKENIZER, 0)
    assert store.documents().count() == store.occurrences([0]).count() == 0
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_store(corpus(spark, []), str(tmp_path), TOKENIZER, 0)


def test_stored_token_ids_query_summarizes_every_document(spark, data_dirs):
    documents = expected_store_layout(load_sample_rows(data_dirs["sample"]))
    expected = [
        (doc_id, start, len(ids), crc32(ids_to_bytes(*ids)))
        for doc_id, start, ids in documents
    ]
    assert (
        sort_rows(queries.stored_token_ids(spark, data_dirs["sample"]).collect())
        == expected
    )
