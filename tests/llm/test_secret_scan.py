"""Tests that secret spans match Python's `re` and findings are classified by owner count.

All credentials are synthetic.
"""

from __future__ import annotations

import random
import re
from hashlib import sha256

from pyspark.sql.functions import col, lit

from orderloom.llm import queries
from orderloom.llm.secret_scan import find_candidates, scan_secrets
from orderloom.session import create_report_df
from tests.llm.corpora import (
    corpus,
    sort_rows,
    make_edge_case_rows,
    has_no_python_udfs,
    load_sample_rows,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_for_edge_case_and_secret_dense_texts(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "Secret",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "AKIA",
        "X9Y8Z7Q",
    ]
    fragments += [
        "0a1b2c3d",
        "deadbeef",
        "é",
        "\U0001f511",
        ".",
        "token=",
        "passwd : '",
    ]
    dense_texts = [
        "".join(rng.choices(fragments, k=count)) for count in [*[40] * 300, 60_000]
    ]
    docs = corpus(
        spark,
        rows := make_edge_case_rows()
        + list(enumerate(dense_texts, 200))
        + [(1, dense_texts[0])] * 2,
    )
    repo_owner_cols = col("doc_id"), lit(None)
    actual_spans = [
        (
            doc_id,
            [
                (finding.kind, finding.start, finding.end)
                for finding in findings
                if finding.base
            ],
        )
        for doc_id, findings in scan_secrets(docs, *repo_owner_cols).collect()
    ]
    assert sort_rows(actual_spans) == sort_rows(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )
    assert has_no_python_udfs(find_candidates(docs, *repo_owner_cols))
    assert scan_secrets(corpus(spark, []), *repo_owner_cols).count() == 0


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    example_key, private_key, shared_key = (
        sha256(bytes([n])).hexdigest()[:32] for n in range(3)
    )
    cases = {
        "manual": (f"{example_key} key zq_Manual9Xk2Lp7Vb4Nn8Rt1", "aabc"),
        "own": (
            f"{private_key} key zq_Own7Hj3Kd9Wm2Yx5Cf8Gs https://me:Tr7x9Qw2zL@host",
            "aaa",
        ),
        "pair": (shared_key, "ab"),
        "filler": (
            "password = changeme12345 https://me:password@host 0000000000000000",
            "a",
        ),
        "unowned": ("token=Zk81mQp03LxV77", [None, None]),
    }
    rows = [
        (10 * case_index + repo_index, text, f"repository {repo_index}", owner)
        for case_index, (text, owners) in enumerate(cases.values())
        for repo_index, owner in enumerate(owners)
    ]
    docs = create_report_df(
        spark, rows, "doc_id long, text string, repo string, owner string"
    )
    findings_by_doc = dict(scan_secrets(docs, col("repo"), col("owner")).collect())
    verdicts = {
        name: [
            (f.kind, f.verdict, f.n_repositories, f.n_owners)
            for f in findings_by_doc[10 * case_index]
        ]
        for case_index, name in enumerate(cases)
    }
    assert verdicts == {
        "manual": [("hex", "example", 4, 3)],
        "own": [("hex", "live", 3, 1), ("opaque", "live", 3, 1), ("url", "live", 3, 1)],
        "pair": [("hex", "shared", 2, 2)],
        "filler": [("assign", "weak", 1, 1), ("hex", "weak", 1, 1)],
        "unowned": [("assign", "live", 2, 1)],
    }


def test_query_reports_base_spans(spark, data_dirs):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        kinds = [span[0] for span in reference_spans(text)]
        spans_str = ",".join(":".join(map(str, span)) for span in reference_spans(text))
        return (
            doc_id,
            *map(kinds.count, REFERENCE_RULES),
            sha256(spans_str.encode()).hexdigest(),
            spans_str,
        )

    actual = queries.secret_spans(spark, data_dirs["sample"]).collect()
    expected = sort_rows(
        build_expected_row(*row) for row in load_sample_rows(data_dirs["sample"])
    )
    assert sort_rows(row[:6] for row in actual) == expected
