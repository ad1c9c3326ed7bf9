"""Tests that PII detection matches reference regexes and only disclosing terms are redacted.

All names, addresses and numbers are synthetic.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import when

from orderloom.llm import queries, sanitising
from orderloom.llm.personal_data import ENTITY_KINDS, find_entities
from orderloom.llm.sanitising import (
    DisclosurePolicy,
    compute_disclosures,
    find_mentions,
    sanitise,
)
from orderloom.session import settings
from orderloom.sources.scratch import checkpoint
from tests.llm.corpora import (
    corpus,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# "Zyxwick" and "harpist" are strongly associated with the email address; many other words
# start with "har".
LETTERS = [
    "Write to the harpist of Zyxwick at ann@example.org soon.",
    f"The harpist (ANN@example.org) left Zyxwick. {generate_text(1, 24)} Zyxwick is far.",
    "Call +1 (555) 010-9999 or 10.0.0.1 about the Quorble.",
    "Call +1 (555) 010-9999 or 10.0.0.1 about the Quorble.",
    "Zyxwick has no address.",
    *(f"Write to the hard harbour of {generate_text(seed, 12)}" for seed in range(95)),
]
# Replacements for the generated words in LETTERS[1] that occur in at most one other document.
RARE_WORDS = {"hael": "[REMOVED]"} | {
    word: f"{word[:3].lower()}…"
    for word in "logu Ancorfin corfinde nubleing nubleel orguor meringde haan".split()
}


def is_valid(kind: str, candidate: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits[::-1])
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in candidate.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def generate_pii_dense_texts(count: int) -> list[str]:
    rng = random.Random(1)
    fragments = [
        *"@@..+ -()_é\U0001f600",
        "a",
        "b.c",
        "0",
        "1",
        "25.",
        "256",
        "007.",
        "4111",
        "٣",
    ]
    fragments += ["1.2.3.4", "4111 1111 1111 1111", "+49 30 1234567", "x@y.z"]
    return ["".join(rng.choices(fragments, k=i % 25)) for i in range(count)]


def test_entities_match_reference_regexes():
    for text in generate_pii_dense_texts(20_000):
        assert [span[:3] for span in find_entities(text)] == reference_spans(text)


def test_scans_long_character_runs_in_linear_time():
    runs = [
        "a" * 10**6,
        "@",
        "1" * 10**6,
        ".",
        "1 " * 10**5,
        "+1" + "(" * 10**6,
        "0" * 9000,
    ]
    assert [span.kind for span in find_entities(" ".join(runs) + ".1.2.3")] == ["ip"]


def test_preserves_columns_and_clean_text_for_edge_case_rows(spark):
    rows = (
        make_edge_case_rows()
        + list(enumerate(generate_pii_dense_texts(600), 200))
        + [(None, "a@b.cd")] * 2
    )
    result_df = sanitise(docs := corpus(spark, rows))
    assert result_df.columns == [*docs.columns, "spans"]
    result_rows = result_df.collect()
    actual_spans = [
        (row.doc_id, [tuple(span) for span in row.spans if span.kind != "term"])
        for row in result_rows
    ]
    expected_spans = [(doc_id, reference_spans(text)) for doc_id, text in rows]
    assert sort_rows(actual_spans) == sort_rows(expected_spans)
    clean_rows = [
        row for row, (_, entities) in zip(rows, expected_spans) if not entities
    ]
    assert sort_rows(row[:2] for row in result_rows if not row.spans) == sort_rows(
        clean_rows
    )


def test_disclosure_is_pmi_divided_by_entity_information_content(spark):
    docs = corpus(spark, enumerate(LETTERS))
    disclosures = compute_disclosures(docs, checkpoint(find_mentions(docs)))
    email_hash = sha256(b"email:ann@example.org").digest()
    disclosures = {
        row.term: row.disclosure
        for row in disclosures.collect()
        if row.entity == email_hash
    }

    def expected_disclosure(doc_freq: int) -> float:
        return math.log((2 / (doc_freq + 2 / 100)) / (2 / 100)) / -math.log(2 / 100)

    doc_freqs = {"harpist": 2, "zyxwick": 3, "zyx…": 3, "har…": 97, "the": 99}
    assert [disclosures[term] for term in doc_freqs] == pytest.approx(
        list(map(expected_disclosure, doc_freqs.values()))
    )


def test_redacts_rare_name_next_to_single_occurrence_email(spark):
    texts = [
        "Jo Zyxwick, jo@x.org",
        *(f"Jo wrote: {generate_text(seed, 12)}" for seed in range(19)),
    ]
    actual = (
        sanitise(corpus(spark, enumerate(texts))).select("doc_id", "text").collect()
    )
    assert sort_rows(actual) == list(enumerate(["Jo [REMOVED], [EMAIL]", *texts[1:]]))


def test_redacts_name_regardless_of_distance_from_email(spark):
    body = generate_text(1, 48)
    texts = [f"Zyxwick: Quorble. {body} jo@x.org"] * 9 + [
        f"Zyxwick: {body} Quorble, jo@x.org"
    ]
    result_df = sanitise(corpus(spark, enumerate([*texts, *[body] * 90]))).select(
        "doc_id", "text"
    )
    assert [text for _, text in sort_rows(result_df.collect())] == [
        *[f"[REMOVED]: [REMOVED]. {body} [EMAIL]"] * 9,
        f"[REMOVED]: {body} [REMOVED], [EMAIL]",
        *[body] * 90,
    ]


def test_disclosures_match_reference_cooccurrence_counts(spark, monkeypatch):
    monkeypatch.setattr(sanitising, "BROADCAST_COUNTS", 50)
    emails = [f"n{math.isqrt(n)}@x.org" if n < 50 else "" for n in range(120)]
    rows = [(n, f"{generate_text(n, 36)} {email}") for n, email in enumerate(emails)]
    rows += rows[:3]
    doc_terms = [
        (emails[n], set(re.findall("[a-z]+", text.lower()))) for n, text in rows
    ]
    entity_counts = Counter(email for email, _ in doc_terms)
    term_counts = Counter(term for _, terms in doc_terms for term in terms)
    pair_counts = Counter(
        (email, term) for email, terms in doc_terms if email for term in terms
    )
    expected = {}
    for (email, term), pair_count in pair_counts.items():
        prior = entity_counts[email] / len(rows)
        if (
            disclosure := 1 - math.log(pair_count / (term_counts[term] + prior), prior)
        ) > 0.8:
            expected[sha256(f"email:{email}".encode()).digest(), term] = disclosure
    docs = corpus(spark, rows)
    actual = compute_disclosures(
        docs, checkpoint(find_mentions(docs)), DisclosurePolicy(broader=[]), 0.8
    ).collect()
    assert {(row.entity, row.term): row.disclosure for row in actual} == pytest.approx(
        expected
    )


@pytest.mark.parametrize("as_if_large", [False, True], ids=["small", "large"])
def test_disclosing_terms_are_generalised_or_removed(spark, monkeypatch, as_if_large):
    if as_if_large:
        monkeypatch.setattr(sanitising, "MAX_COPIED_TERMS", 0)
        monkeypatch.setattr(sanitising, "broadcast_if_small", checkpoint)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        texts = dict(
            sanitise(corpus(spark, enumerate(LETTERS)))
            .select("doc_id", "text")
            .collect()
        )
    redacted_body = re.sub(
        r"\w+", lambda match: RARE_WORDS.get(match[0], match[0]), generate_text(1, 24)
    )
    assert [texts[doc_id] for doc_id in range(100)] == [
        "Write to the har… of [REMOVED] [REMOVED] [EMAIL] [REMOVED].",
        f"The har… ([EMAIL]) [REMOVED] [REMOVED]. {redacted_body} [REMOVED] [REMOVED] [REMOVED].",
        *["[REMOVED] [PHONE] or [IP] [REMOVED] the [REMOVED]."] * 2,
        *LETTERS[4:],
    ]


def test_generalises_terms_with_custom_taxonomy(spark):
    def generalise_term(term):
        return when(term.isin("harpist", "harbour"), "thing")

    policy = DisclosurePolicy(max_disclosure=0.95, broader=[generalise_term])
    row = (
        sanitise(corpus(spark, enumerate(LETTERS)), policy).filter("doc_id = 0").first()
    )
    assert row.text == "Write to the thing of Zyxwick [REMOVED] [EMAIL] [REMOVED]."
    term_spans = [("term", 13, 20), ("term", 32, 34), ("term", 51, 55)]
    assert list(map(tuple, row.spans)) == [("email", 35, 50), *term_spans]


def test_query_reports_base_spans(spark, data_dirs):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        kinds = [span[0] for span in reference_spans(text)]
        spans_str = ",".join(":".join(map(str, span)) for span in reference_spans(text))
        return (
            doc_id,
            *map(kinds.count, ENTITY_KINDS),
            sha256(spans_str.encode()).hexdigest(),
            spans_str,
        )

    actual = queries.personal_data_spans(spark, data_dirs["sample"]).collect()
    expected = sort_rows(
        build_expected_row(*row) for row in load_sample_rows(data_dirs["sample"])
    )
    assert (
        sort_rows((*row[:6], row.spans.partition(",term")[0]) for row in actual)
        == expected
    )
