"""Find near duplicates using SimHash, with a byte-position index and a count filter.

Fingerprints within Hamming distance `d` match in at least `8 - d` of their 8 bytes. An inverted
index from (position, byte) to fingerprints counts each pair's matching bytes; pairs that reach the
minimum are verified by their exact Hamming distance.

A single corpus-wide index would have only 2,048 posting lists, so it is partitioned into buckets. A
bucket holds the distinct fingerprints that match outside `d + 1` wildcard positions, and the sets
of wildcard positions are chosen so that any `d` positions are covered by one of them. No matching
pair is missed, and bucket size is bounded by the number of wildcard bits, regardless of corpus size
or the number of duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, isnull, posexplode, struct
from xxhash import xxh64_intdigest

from orderloom.llm.arrays import (
    blocks,
    lengths_to_offsets,
    run_starts,
    iter_bounded_spans,
)
from orderloom.llm.documents import doc_key, filter_by_verdicts, text_or_empty
from orderloom.operators.components import find_component_roots
from orderloom.operators.joins import skew_aware_join
from orderloom.sources.scratch import checkpoint

# Edges each task contracts locally into star graphs before distributed connected components runs.
LINKS_PER_TASK = 2**20

_PAIRS_AT_ONCE = 2**20
_SHINGLE_BATCH_SIZE = 2**16
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = 3, seed: int = 42
) -> DataFrame:
    """Return each row's `doc_key` and its 64-bit `fingerprint`.

    Texts are lower-cased (A-Z only) and split on ASCII whitespace. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes, duplicates included, so a tie gives 0. A text with fewer
    than `shingle_words` words is a single shingle, and a null or blank text has fingerprint 0.
    """

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            hashes, shingle_counts = _hash_shingles(block["text"], shingle_words, seed)
            fingerprints = _majority_bits(hashes, shingle_counts).view(np.int64)
            yield pa.record_batch(
                {"doc_key": block["doc_key"], "fingerprint": fingerprints}
            )

    schema = "doc_key struct<doc_id: long, text_hash: long>, fingerprint long"
    return docs.select(doc_key(), text_or_empty().alias("text")).mapInArrow(
        fingerprint_partition, schema
    )


def link_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return edges `a`, `b` with the same connected components as all pairs within `max_distance`.

    Each task reduces its verified pairs to star graphs, so edges never outnumber index entries.
    """
    if not 0 <= max_distance < 8:
        raise ValueError("Only fingerprints within 7 bits are sure to share a byte")
    layouts = np.array(choose_wildcard_positions(max_distance))

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket_ids, layout_ids, fingerprints in _iter_complete_buckets(batches):
            roots = np.arange(len(fingerprints))
            for pairs in _iter_verified_pairs(
                bucket_ids, layouts[layout_ids], fingerprints, max_distance
            ):
                roots = _union_sets(roots, *pairs)
            yield _build_star_edges(fingerprints.view(np.int64), roots)

    masks = ~(np.int64(255) << 8 * layouts).sum(axis=1)
    bucket_keys = array(*(col("fingerprint").bitwiseAND(int(mask)) for mask in masks))
    entries = distinct_fingerprints.select(
        posexplode(bucket_keys).alias("layout", "pinned"), "fingerprint"
    )
    sorted_entries = entries.repartition("pinned", "layout").sortWithinPartitions(
        "pinned", "layout"
    )
    return sorted_entries.mapInArrow(build_edges, "a long, b long")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, seed: int = 42
) -> DataFrame:
    """Return `doc_key`, `doc_id`, `fingerprint`, `component_id` and `kept` for each row.

    Near duplicates are grouped into connected components; texts without words are matched like any
    others. A component's id is its smallest `doc_id`, and that row is kept. Null ids sort last, and
    duplicate rows each produce an output row. Empty input returns no rows.
    """
    doc_fingerprints = checkpoint(compute_fingerprints(docs, shingle_words, seed))
    sort_key = struct(isnull("doc_key.doc_id"), "doc_key")
    distinct_fingerprints = checkpoint(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = _find_fingerprint_roots(
        checkpoint(link_fingerprints(distinct_fingerprints, max_distance))
    )
    members = distinct_fingerprints.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    members = checkpoint(members.withColumn("root", coalesce("root", "fingerprint")))
    representatives = members.groupBy("root").agg(
        F.min("first")["doc_key"].alias("keeper")
    )
    components = skew_aware_join(
        members.drop("first"), representatives, "root", "inner"
    )
    return skew_aware_join(doc_fingerprints, components, "fingerprint").select(
        "doc_key",
        "doc_key.doc_id",
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        (col("doc_key") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per `find_near_duplicates` component, even if that row has exact duplicates."""
    verdicts = find_near_duplicates(docs, shingle_words, max_distance).select(
        "doc_key", "kept"
    )
    return filter_by_verdicts(docs, checkpoint(verdicts), once=True)


def choose_wildcard_positions(max_distance: int) -> list[tuple[int, ...]]:
    """Greedily choose a few sets of `max_distance + 1` byte positions that cover all smaller sets."""
    uncovered = set(combinations(range(8), max_distance))
    chosen = []
    while uncovered:
        best = max(
            combinations(range(8), max_distance + 1),
            key=lambda positions: len(
                uncovered.intersection(combinations(positions, max_distance))
            ),
        )
        uncovered.difference_update(combinations(best, max_distance))
        chosen.append(best)
    return chosen


def _hash_shingles(
    texts: pa.Array, size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in text order, and the shingle count of each text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(trimmed)
    words = word_lists.flatten().cast(pa.binary())
    offsets = word_lists.offsets.to_numpy()
    has_words = pc.binary_length(trimmed).to_numpy() > 0
    counts = np.maximum(np.diff(offsets) - size + 1, 1) * has_words
    shingle_starts = np.arange(counts.sum()) + (
        offsets[:-1] - lengths_to_offsets(counts)[:-1]
    ).repeat(counts)
    text_ends = offsets[1:].repeat(counts)
    hashes = np.empty(len(shingle_starts), "<u8")
    for batch_start in range(0, len(shingle_starts), _SHINGLE_BATCH_SIZE):
        starts, ends = (
            shingle_starts[
                batch_slice := slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
            ],
            text_ends[batch_slice],
        )
        columns = [
            words.take(pa.array(starts + n, mask=starts + n >= ends))
            for n in range(size)
        ]
        shingles = pc.binary_join_element_wise(*columns, b" ", null_handling="skip")
        digests = map(
            xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(seed)
        )
        hashes[batch_slice] = np.fromiter(digests, np.uint64, len(starts))
    return hashes, counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    bin_offsets = (np.arange(len(counts)) * 256).repeat(counts)
    hash_bytes = hashes.view(np.uint8)
    set_bit_counts = [
        np.bincount(
            bin_offsets + hash_bytes[position::8], minlength=256 * len(counts)
        ).reshape(-1, 256)
        @ _BYTE_TO_BITS.astype(float)
        for position in range(8)
    ]
    is_set = 2 * np.hstack(set_bit_counts) > counts[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<u8").ravel()


def _iter_complete_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bucket ids, layout ids and fingerprints of sorted entries, skipping singleton buckets."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        entries = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        is_last_bucket = (entries[:2] == entries[:2, -1:]).all(axis=0)
        pending = entries[:, is_last_bucket]
        yield _drop_singleton_buckets(entries[:, ~is_last_bucket])
    yield _drop_singleton_buckets(pending)


def _drop_singleton_buckets(entries: np.ndarray) -> tuple[np.ndarray, ...]:
    bucket_ids = np.zeros(entries.shape[1], np.int64)
    bucket_ids[1:] = np.cumsum((entries[:2, 1:] != entries[:2, :-1]).any(axis=0))
    shares_bucket = np.bincount(bucket_ids)[bucket_ids] > 1
    return (
        bucket_ids[shares_bucket],
        entries[0, shares_bucket],
        entries[2, shares_bucket].view("<u8"),
    )


def _iter_verified_pairs(
    bucket_ids: np.ndarray,
    wildcard_positions: np.ndarray,
    fingerprints: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs within `max_distance`, probing the index in batches."""
    n_rows, n_wildcards = wildcard_positions.shape
    wildcard_bytes = np.take_along_axis(
        fingerprints.view(np.uint8).reshape(-1, 8), wildcard_positions, axis=1
    )
    index_keys = (
        bucket_ids[:, None] << 11 | wildcard_positions << 8 | wildcard_bytes
    ).ravel()
    order = np.argsort(index_keys, kind="stable")
    postings = order // n_wildcards
    starts = run_starts(index_keys[order])
    # Pair each entry with the entries before it in its posting list.
    list_starts = np.empty_like(order)
    candidate_counts = np.empty_like(order)
    list_starts[order] = starts.repeat(np.diff(starts, append=len(order)))
    candidate_counts[order] = np.arange(len(order)) - list_starts[order]
    for start_row, stop_row in iter_bounded_spans(
        lengths_to_offsets(candidate_counts)[::n_wildcards], _PAIRS_AT_ONCE
    ):
        probes = np.arange(start_row * n_wildcards, stop_row * n_wildcards)
        sizes = candidate_counts[probes]
        posting_indices = np.arange(sizes.sum()) + (
            list_starts[probes] - lengths_to_offsets(sizes)[:-1]
        ).repeat(sizes)
        pair_keys = (probes // n_wildcards).repeat(sizes) * n_rows + postings[
            posting_indices
        ]
        pairs, match_counts = np.unique(pair_keys, return_counts=True)
        shared_bytes = 8 - n_wildcards + match_counts
        a, b = np.divmod(pairs[shared_bytes >= 8 - max_distance], n_rows)
        is_within_distance = (
            np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
        )
        yield a[is_within_distance], b[is_within_distance]


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each pair's sets; input and output `roots` map each element to its set's minimum."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _build_star_edges(fingerprints: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
    )


def _find_fingerprint_roots(edges: DataFrame) -> DataFrame:
    """Map each linked fingerprint to the smallest in its component; the root itself gets no row."""

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = [
            np.array([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if endpoints:
            fingerprints, indices = np.unique(
                np.hstack(endpoints).ravel(), return_inverse=True
            )
            yield _build_star_edges(
                fingerprints,
                _union_sets(np.arange(len(fingerprints)), *indices.reshape(2, -1)),
            )

    n_partitions = edges.count() // LINKS_PER_TASK + 1
    star_edges = edges.repartition(n_partitions).mapInArrow(
        contract_edges, "a long, b long"
    )
    return star_edges if n_partitions == 1 else find_component_roots(star_edges)
