"""Test SimHash fingerprints and components against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from orderloom.llm import queries, simhash
from orderloom.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicates,
)
from orderloom.session import create_report_df, settings
from tests.llm.corpora import (
    Rows,
    corpus,
    sort_rows,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)


def fingerprint(text: str | None) -> int:
    words = lower_ascii(text).split()
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[n : n + 3]), 42) for n in shingle_starts], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(nodes: set[int], edges: list[tuple]) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def near_duplicate_components(
    fingerprints: set[int], max_distance: int
) -> dict[int, frozenset]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    return connected_components(fingerprints, edges)


def expected_rows(rows: Rows) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = near_duplicate_components({value for _, value in fingerprints}, 2)
    min_doc_ids = {}
    for doc_id, value in sort_rows(fingerprints):
        min_doc_ids.setdefault(components[value], doc_id)
    return sort_rows(
        (doc_id, value, min_doc_ids[components[value]])
        for doc_id, value in fingerprints
    )


def generate_revisions(count: int) -> Rows:
    """Generate texts that each differ from the previous by one word, so links form long chains."""
    words = generate_text(8, 900).split()
    replacements = generate_text(9, 900).split()
    return [(1000 - n, " ".join(replacements[:n] + words[n:])) for n in range(count)]


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 7])
def test_linked_components_match_brute_force(spark, monkeypatch, distance):
    rng = random.Random(distance)
    fingerprints = {0, 2**63, 2**64 - 1, *range(256, 700, 3)}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(value)
    monkeypatch.setattr(simhash, "_PAIRS_AT_ONCE", 500)
    signed_values = np.array(list(fingerprints), "u8").view("i8").tolist()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        edges_df = link_fingerprints(
            create_report_df(spark, zip(signed_values), "fingerprint long"), distance
        )
        unsigned_edges = [(a % 2**64, b % 2**64) for a, b in edges_df.collect()]
    assert connected_components(
        fingerprints, unsigned_edges
    ) == near_duplicate_components(fingerprints, distance)
    assert len(unsigned_edges) <= len(fingerprints) * len(
        simhash.choose_wildcard_positions(distance)
    )


@pytest.mark.parametrize("links_per_task", [20, 2**20], ids=["many_tasks", "one_task"])
def test_finds_near_duplicates_in_edge_cases_and_revision_chains(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(simhash, "LINKS_PER_TASK", links_per_task)
    rows = make_edge_case_rows() + generate_revisions(120)
    result = find_near_duplicates(corpus(spark, rows)).collect()
    actual = sort_rows(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result
    )
    assert actual == expected_rows(rows)
    assert len({row[2] for row in actual}) < len({row[1] for row in actual}) - 20


def test_deduplication_keeps_one_row_per_component(spark):
    docs_df = corpus(spark, rows := make_edge_case_rows() + generate_revisions(20))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {
        (doc_id, value)
        for doc_id, value, component_id in expected_rows(rows)
        if doc_id == component_id
    }
    actual = [(row.doc_id, fingerprint(row.text)) for row in deduplicated_df.collect()]
    assert sort_rows(actual) == sort_rows(expected)


def test_near_duplicate_query_matches_brute_force(spark, data_dirs):
    actual = queries.near_duplicate_components(spark, data_dirs["sample"]).collect()
    expected = expected_rows(load_sample_rows(data_dirs["sample"]))
    assert sort_rows(actual) == [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    ]
