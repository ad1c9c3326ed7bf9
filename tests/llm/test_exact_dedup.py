"""Tests for exact deduplication, including streaming with late files and hash collisions."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from orderloom.llm import exact_dedup, queries
from orderloom.llm.exact_dedup import (
    DuplicateIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from orderloom.statements import build_statement
from tests.llm.corpora import (
    Rows,
    corpus,
    sort_rows,
    lower_ascii,
    make_edge_case_rows,
    has_no_python_udfs,
)
from tests.support import assert_results_equal, run_sql, write_parquet

COLUMNS = {"doc_id": "bigint", "text": "string"}


def expected_dedup_results(rows: Rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        groups[lower_ascii(text)].append(doc_id)
    return sort_rows(
        (doc_id, ids[-1], len(ids), row_number == len(ids))
        for ids in groups.values()
        for row_number, doc_id in enumerate(ids, 1)
    )


def collect_dedup_results(result_df) -> list[tuple]:
    assert has_no_python_udfs(result_df)
    return sort_rows(
        result_df.select("doc_id", "keep_id", "group_size", "kept").collect()
    )


def test_groups_edge_case_rows_by_ascii_lowercased_bytes(spark):
    rows = [
        *make_edge_case_rows(),
        (50, "É"),
        (51, "é"),
        (52, "one "),
        (53, "ONE"),
        (None, "one"),
    ]
    assert collect_dedup_results(
        find_exact_duplicates(corpus(spark, rows))
    ) == expected_dedup_results(rows)


def test_drops_duplicates_and_preserves_columns(spark):
    docs = corpus(spark, make_edge_case_rows())
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected_ids = [
        row[:1] for row in expected_dedup_results(make_edge_case_rows()) if row[3]
    ]
    assert sort_rows(deduped_df.select("doc_id").collect()) == expected_ids


def test_index_state_handles_restarts_failures_and_hash_collisions(
    spark, tmp_path, monkeypatch
):
    def hash_by_length(content):
        return length(content).cast("string").cast("binary")

    source = tmp_path / "odd name %20"
    index = DuplicateIndex(
        spark, str(source), str(tmp_path / "index"), hash_by_length, 1
    )
    first_batch = [(5, "cat"), (1, "Cat"), (2, "dog"), (3, "horse"), (4, "unique")]
    late_batch = [(9, "CAT"), (0, "DOG"), (7, "eel"), (8, "Horse"), (6, "ox")]
    write_parquet(
        source / "first.parquet",
        [dict(zip(COLUMNS, row)) for row in first_batch],
        COLUMNS,
    )
    assert collect_dedup_results(index.catch_up().verdicts()) == expected_dedup_results(
        first_batch
    )
    assert list(tmp_path.glob("index/progress/state/state/0/*/SSTs/*.sst"))

    def fail_write(*_):
        raise ConnectionError("storage is gone")

    write_parquet(
        source / "later.parquet",
        [dict(zip(COLUMNS, row)) for row in late_batch],
        COLUMNS,
    )
    os.utime(source / "later.parquet", (0, 10**9))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(exact_dedup, "write_table", fail_write)
        index.catch_up()
    assert collect_dedup_results(
        index.catch_up().catch_up().verdicts()
    ) == expected_dedup_results(first_batch + late_batch)


def test_query_matches_reference_sql(spark, data_dirs):
    expected = run_sql(data_dirs["sample"], build_statement("exact_duplicate_groups"))
    assert_results_equal(
        queries.exact_duplicate_groups(spark, data_dirs["sample"]), expected
    )
