"""Detect credentials and separate copied examples from likely live secrets, without UDFs.

Regex detectors find candidates, then the distinct repositories and owners of each value's hash are
counted across the corpus. A value shared by many owners is treated as a documentation example,
whereas a high-entropy value with a single owner may be in use. Raw values are never shuffled or
stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    inline,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from orderloom.llm.documents import doc_key, valid_utf8_text
from orderloom.llm.expressions import let
from orderloom.operators.joins import skew_aware_join
from orderloom.sources.scratch import checkpoint


@dataclass(frozen=True)
class Detector:
    """A Java regex, the capture group containing the secret, and the secret's minimum length.

    Matches from a `base` detector are always reported; others only if classified `live` or `shared`.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0
    base: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*+[:=]\x20*+["']?([A-Z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
        base=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}", base=True),
    Detector("hex", r"[0-9a-f]{16,}", base=True),
    Detector("url", r"://[^\s/:@]++:([^\s/:@]{8,}+)@", group=1),
    # A long run of token characters with a digit and mixed case, the format most providers issue.
    Detector(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{20})(?=[\w+-]*?\d)(?=[\w+-]*?[a-z])(?=[\w+-]*?[A-Z])[\w+-]+",
    ),
)

# Substrings that mark a value as a placeholder.
_PLACEHOLDER_REGEX = (
    r"(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|x{6}"
)
_MIN_BITS_PER_CHARACTER = 3.0


def find_candidates(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """Return the leftmost non-overlapping matches of each detector, with the hash of their value.

    `start` and `end` are code point offsets. They are computed as running totals of match and gap
    lengths, which keeps the runtime linear regardless of how many matches a text has.
    """
    source_columns = [
        repository.cast("string").alias("repository"),
        owner.cast("string").alias("owner"),
    ]
    texts = docs.select(doc_key(), *source_columns, valid_utf8_text())
    matches_col = concat(
        *(_matches(col("text"), *entry) for entry in enumerate(DETECTORS))
    )
    # Deduplicate so that duplicate rows do not inflate the running total.
    matches = texts.select(
        "doc_key", "repository", "owner", inline(matches_col)
    ).distinct()
    match_window = Window.partitionBy(
        "doc_key", "repository", "owner", "detector"
    ).orderBy("number")
    end = F.sum(col("gap") + col("length")).over(match_window)
    spans = matches.withColumns({"start": end - col("length"), "end": end})
    return spans.filter("is_long_enough").drop(
        "number", "gap", "length", "is_long_enough"
    )


def classify_candidates(
    candidates: DataFrame, min_example_owners: int = 3
) -> DataFrame:
    """Add `n_repositories`, `n_owners` and a `verdict` to each candidate.

    A value is an `example` if it has at least `min_example_owners` owners. Otherwise it is `weak`
    if it does not look random, `live` if it has a single owner, and `shared` if it has several. All
    null owners count as one, as do an owner's null repositories.
    """
    value_locations = candidates.select(
        "value_sha256", "owner", "repository"
    ).distinct()
    repo_counts_by_owner = value_locations.groupBy("value_sha256", "owner").count()
    value_stats = repo_counts_by_owner.groupBy("value_sha256").agg(
        F.sum("count").alias("n_repositories"), count("*").alias("n_owners")
    )
    verdict = (
        when(col("n_owners") >= min_example_owners, "example")
        .when(~col("looks_random"), "weak")
        .when(col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    return skew_aware_join(candidates, value_stats, "value_sha256").withColumn(
        "verdict", verdict
    )


def scan_secrets(
    docs: DataFrame, repository: Column, owner: Column, min_example_owners: int = 3
) -> DataFrame:
    """Return each row's `doc_id` and its `findings`, sorted by start offset and then by detector.

    A finding has `kind`, `start`, `end`, `base`, `verdict`, `n_repositories`, `n_owners` and
    `value_sha256`. Null and empty texts have no findings. Rows with null ids are scanned normally,
    and duplicate rows each get the same findings. Empty input returns no rows.
    """
    classified = classify_candidates(
        checkpoint(find_candidates(docs, repository, owner)), min_example_owners
    )
    detail_columns = (
        "kind",
        "end",
        "base",
        "verdict",
        "n_repositories",
        "n_owners",
        "value_sha256",
    )
    findings = (
        classified.filter("base OR verdict IN ('live', 'shared')")
        .groupBy("doc_key")
        .agg(
            sort_array(collect_set(struct("start", "detector", *detail_columns))).alias(
                "findings"
            )
        )
    )
    return skew_aware_join(
        checkpoint(docs.select(doc_key())), findings, "doc_key"
    ).select("doc_key.doc_id", coalesce("findings", array()).alias("findings"))


def _matches(text: Column, detector_index: int, detector: Detector) -> Column:
    """Return one struct per detector match; only texts with a match are scanned twice."""

    def build_match_struct(match: Column, match_index: Column, gaps: Column) -> Column:
        value = regexp_extract(match, detector.pattern, detector.group)
        return struct(
            lit(detector_index).alias("detector"),
            lit(detector.kind).alias("kind"),
            lit(detector.base).alias("base"),
            match_index.alias("number"),
            length(gaps[match_index]).alias("gap"),
            length(match).alias("length"),
            (length(value) >= detector.min_length).alias("is_long_enough"),
            let(value, _looks_random).alias("looks_random"),
            sha2(value, 256).alias("value_sha256"),
        )

    def build_match_array(matches: Column) -> Column:
        return let(
            when(size(matches) > 0, split(text, detector.pattern)),
            lambda gaps: transform(
                matches,
                lambda match, match_index: build_match_struct(match, match_index, gaps),
            ),
        )

    return let(regexp_extract_all(text, lit(detector.pattern), 0), build_match_array)


def _looks_random(value: Column) -> Column:
    """Check whether a value mixes letters and digits, is not a placeholder, and has enough entropy."""

    def accumulate_entropy(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(value, character)) / length(value)
        return acc - probability * log2(probability)

    entropy = aggregate(array_distinct(split(value, "")), lit(0.0), accumulate_entropy)
    is_plausible = (
        value.rlike("[A-Za-z]")
        & value.rlike("[0-9]")
        & ~value.rlike(_PLACEHOLDER_REGEX)
    )
    return is_plausible & (entropy >= _MIN_BITS_PER_CHARACTER)
