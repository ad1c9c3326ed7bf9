"""Tests for quality metrics (against a Python reference) and the unsupervised label model."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from orderloom.llm import queries
from orderloom.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    apply_quality_rules,
    drop_low_quality,
    fit_label_model,
    score_quality,
)
from tests.llm.corpora import (
    corpus,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    has_no_python_udfs,
    load_sample_rows,
)

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text := text or "")
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    word_stats = (len(words), sum(map(len, words)))
    return (
        doc_id,
        *word_stats,
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_edge_case_metrics_match_reference(spark):
    phrase = " ".join(f"w{n}" for n in range(15))
    edge_cases = [
        "a a a",
        "a a a a",
        "a b c\n\na b c\n \n \na b c\r",
        generate_text(1, 49),
        generate_text(1, 50),
    ]
    edge_cases += [
        f"{phrase} {generate_text(2, count)} {phrase}" for count in (29, 30)
    ] + ["spam " * 50_000]
    docs = corpus(
        spark, rows := make_edge_case_rows() + list(enumerate(edge_cases, 200))
    )
    scored_df = score_quality(docs)
    assert sort_rows(scored_df.select("doc_id", *MEASURES).collect()) == sort_rows(
        expected_quality_metrics(*row) for row in rows
    )
    assert scored_df.filter("base_failed AND kept").isEmpty() and has_no_python_udfs(
        apply_quality_rules(docs)
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    expected = scored_df.filter("kept").select("doc_id").collect()
    assert sort_rows(filtered_df.select("doc_id").collect()) == sort_rows(expected)


def test_label_model_recovers_accuracies_from_vote_agreement():
    rng = random.Random(1)
    accuracies = (0.97, 0.9, 0.85, 0.8, 0.7, 0.5)
    pattern_counts = Counter()
    for _ in range(20_000):
        true_label = GOOD if rng.random() < 0.7 else BAD
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        ]
        pattern_counts[
            tuple(ABSTAIN if rng.random() < 0.2 else vote for vote in votes)
        ] += 1
    model = fit_label_model(pattern_counts, len(accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert list(map(model.accuracy, range(6))) == pytest.approx(accuracies, abs=0.02)
    assert model.posterior((GOOD, GOOD, ABSTAIN, ABSTAIN, BAD, BAD)) > 0.9
    assert model.posterior((BAD, BAD, ABSTAIN, ABSTAIN, GOOD, GOOD)) < 0.1


def test_tolerates_one_rule_violation_but_rejects_multiple(spark):
    clean = [generate_text(seed) for seed in range(200)]
    unpunctuated = [generate_text(seed).replace(".", "") for seed in range(200, 210)]
    all_caps = [
        generate_text(seed).upper().replace(" ", "!! ") for seed in range(210, 230)
    ]
    symbol_heavy = [generate_text(seed).replace(" ", " | ") for seed in range(230, 250)]
    docs = corpus(spark, enumerate(clean + unpunctuated + all_caps + symbol_heavy))
    assert sorted(row.doc_id for row in drop_low_quality(docs).collect()) == list(
        range(210)
    )
    assert drop_low_quality(corpus(spark, enumerate(clean))).count() == len(clean)


def test_query_agrees_with_held_out_labels(spark, data_dirs):
    scored_rows = queries.quality_verdicts(spark, data_dirs["large"]).collect()
    expected = sort_rows(
        expected_quality_metrics(*row) for row in load_sample_rows(data_dirs["large"])
    )
    assert sort_rows(row[:7] for row in scored_rows) == expected
    labels = pq.read_table(f"{data_dirs['large']}/labels.parquet").to_pylist()
    predictions = {row.doc_id: row.kept for row in scored_rows if not row.base_failed}
    confusion_matrix = Counter(
        (row["quality"], predictions.get(row["doc_id"])) for row in labels
    )
    assert confusion_matrix[1, False] <= 0.002 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.02 * confusion_matrix[0, False]
