"""Score document quality with weak supervision, using only built-in DataFrame functions.

Each rule votes good or bad, or abstains. Expectation-maximisation estimates each rule's vote
distribution on good and bad documents from rule agreement across the unlabelled corpus (Dawid and
Skene, 1979). Documents are filtered on posterior probability, so no single rule has a veto.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    exp,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from orderloom.llm.documents import doc_key, filter_by_verdicts, text_or_empty
from orderloom.llm.expressions import let
from orderloom.sources.scratch import checkpoint

BAD, ABSTAIN, GOOD = VOTES = (-1, 0, 1)
VotePattern = tuple[int, ...]

# Documents that are too short or too repetitive are rejected regardless of the votes.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# The model is fitted on counts of vote patterns, of which there are at most 3 ** rules.
MAX_RULES = 12

# In Java regexes, whitespace is exactly the space character and U+0009 to U+000D.
_WORD_REGEX = r"\S+"
_PLAIN_WORDS_REGEX = "[a-z][a-z ]*[a-z]"
# These patterns are counted after collapsing each run of lowercase ASCII words to one letter.
_REGEX_BY_METRIC = {
    "n_symbols": r"[#*$%&|<>]",
    "n_non_letters": r"[^a-z\s\p{L}\p{M}]",
    "n_capitals": r"\p{Lu}",
    "n_unlettered": r"(?<!\S)[^\s\p{L}]++(?!\S)",
    "n_stutters": r"(\p{Punct})\1++",
    "n_ended_lines": r"[.!?。！？…।؟\"'”’»)][^\S\n]*+(?:\n|\z)",
}


@dataclass(frozen=True)
class QualityRule:
    """A labelling rule with SQL predicates on the `measure` columns. Abstains if neither holds."""

    name: str
    good: str
    bad: str


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    QualityRule(
        "letters", "n_letters >= 0.9 * word_chars", "n_letters < 0.8 * word_chars"
    ),
    QualityRule(
        "lettered_words",
        "n_unlettered <= 0.05 * n_words",
        "n_unlettered > 0.2 * n_words",
    ),
    QualityRule(
        "capitals", "n_capitals <= 0.1 * n_letters", "n_capitals > 0.4 * n_letters"
    ),
    QualityRule(
        "stutters", "n_stutters <= 0.02 * n_words", "n_stutters > 0.1 * n_words"
    ),
    QualityRule(
        "word_length",
        "word_chars BETWEEN 4 * n_words AND 7 * n_words",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    ),
    QualityRule(
        "line_ends", "n_ended_lines >= 0.95 * n_lines", "n_ended_lines < 0.5 * n_lines"
    ),
    QualityRule(
        "repeated_lines", "n_dup_lines <= 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
    QualityRule(
        "repeated_words",
        "n_repeat_words <= 0.1 * n_words",
        "n_repeat_words > 0.3 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior for the good class and each rule's class-conditional vote probabilities."""

    good_share: float
    if_good: Sequence[Mapping[int, float]]
    if_bad: Sequence[Mapping[int, float]]

    def weight(self, rule_idx: int, vote: int) -> float:
        """Return the good/bad log-likelihood ratio, or 0 if its sign differs from the vote's."""
        log_ratio = math.log(self.if_good[rule_idx][vote] / self.if_bad[rule_idx][vote])
        return vote * max(vote * log_ratio, 0.0)

    def prior_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: VotePattern) -> float:
        log_odds = self.prior_odds() + sum(
            self.weight(*rule_vote) for rule_vote in enumerate(votes)
        )
        return 1 / (1 + math.exp(-log_odds))

    def accuracy(self, rule_idx: int) -> float:
        """Return the probability that a rule is correct when it does not abstain."""
        p_good = self.good_share
        p_bad = 1 - self.good_share
        p_correct = (
            p_good * self.if_good[rule_idx][GOOD] + p_bad * self.if_bad[rule_idx][BAD]
        )
        p_incorrect = (
            p_good * self.if_good[rule_idx][BAD] + p_bad * self.if_bad[rule_idx][GOOD]
        )
        return p_correct / (p_correct + p_incorrect)


# Prior vote probabilities, weighted as `_PRIOR_PSEUDOCOUNT` documents per class: good documents
# rarely fail a rule, and bad documents fail some rules but not all.
_PRIOR_IF_GOOD = {BAD: 0.02, ABSTAIN: 0.13, GOOD: 0.85}
_PRIOR_IF_BAD = {BAD: 0.35, ABSTAIN: 0.13, GOOD: 0.52}
_PRIOR_PSEUDOCOUNT = 10


def measure(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_key` and quality metrics. All metrics are 0 for text with no words.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts
    words in trigrams that occur more than once. `n_stutters` counts runs of a repeated punctuation
    mark.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    parsed = docs.select(doc_key(), text_or_empty().alias("text")).withColumns(
        {
            "words": regexp_extract_all(text, lit(_WORD_REGEX), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_REGEX)),
            "outline": regexp_replace(text, _PLAIN_WORDS_REGEX, "a"),
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(words, _count_repeated_words),
        **{
            name: regexp_count("outline", lit(pattern))
            for name, pattern in _REGEX_BY_METRIC.items()
        },
    }
    metrics = parsed.select(
        "doc_key", *(n.cast("long").alias(name) for name, n in counts.items())
    )
    return metrics.withColumn("n_letters", col("word_chars") - col("n_non_letters"))


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Return the `measure` columns plus a `base_failed` flag and `votes` (-1, 0 or 1 per rule)."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give from 1 to {MAX_RULES} rules")
    votes = [
        when(expr(rule.bad), BAD).when(expr(rule.good), GOOD).otherwise(ABSTAIN)
        for rule in rules
    ]
    result_cols = {"base_failed": expr(BASE_FAILURE_CONDITION), "votes": array(*votes)}
    return measure(docs).withColumns(result_cols)


def fit_label_model(
    pattern_counts: Mapping[VotePattern, int],
    rule_count: int,
    max_iterations: int = 200,
) -> LabelModel:
    """Fit the label model by expectation-maximisation on document counts per vote pattern."""

    def estimate_vote_probs(
        weights: Mapping[VotePattern, float], prior: Mapping[int, float]
    ) -> list[dict]:
        total = sum(weights.values()) + _PRIOR_PSEUDOCOUNT
        probs = [
            {v: prior[v] * _PRIOR_PSEUDOCOUNT / total for v in VOTES}
            for _ in range(rule_count)
        ]
        for votes, weight in weights.items():
            for rule_idx, vote in enumerate(votes):
                probs[rule_idx][vote] += weight / total
        return probs

    model = LabelModel(0.5, [_PRIOR_IF_GOOD] * rule_count, [_PRIOR_IF_BAD] * rule_count)
    for _ in range(max_iterations):
        # Always assign documents with no BAD votes to the good class. Otherwise, in a corpus
        # without bad documents, the bad class would converge on a harmless minority.
        good_weights = {
            votes: count * (model.posterior(votes) if BAD in votes else 1)
            for votes, count in sorted(pattern_counts.items())
        }
        bad_weights = {
            votes: pattern_counts[votes] - weight
            for votes, weight in good_weights.items()
        }
        good_share = (sum(good_weights.values()) + 1) / (
            sum(pattern_counts.values()) + 2
        )
        prev_good_share = model.good_share
        model = LabelModel(
            good_share,
            estimate_vote_probs(good_weights, _PRIOR_IF_GOOD),
            estimate_vote_probs(bad_weights, _PRIOR_IF_BAD),
        )
        if abs(good_share - prev_good_share) < 1e-10:
            break
    return model


def score_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the `apply_quality_rules` columns plus `doc_id`, posterior `quality` and `kept`.

    The model is fitted on all rows that pass the base check, and these are kept if their quality is
    at least `threshold`. Other rows, including null and empty texts, are never kept. Rows with null
    ids and duplicate rows are scored and counted like any other. Empty input returns no rows.
    """
    doc_votes = checkpoint(apply_quality_rules(docs, rules))
    pattern_counts = (
        doc_votes.filter("NOT base_failed").groupBy("votes").count().collect()
    )
    model = fit_label_model(
        {tuple(votes): count for votes, count in pattern_counts}, len(rules)
    )
    log_odds = lit(model.prior_odds())
    for rule_idx in range(len(rules)):
        log_odds += lit([model.weight(rule_idx, vote) for vote in VOTES])[
            col("votes")[rule_idx] - BAD
        ]
    quality = 1 / (1 + exp(-log_odds))
    is_kept = ~col("base_failed") & (quality >= threshold)
    return doc_votes.withColumns(
        {"doc_id": col("doc_key.doc_id"), "quality": quality, "kept": is_kept}
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`, preserving all input columns."""
    return filter_by_verdicts(docs, score_quality(docs, rules, threshold))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams. Candidates are found by hash, then compared exactly."""

    def hash_trigram(third_word: Column, idx: Column) -> Column:
        return shiftleft(xxhash64(words[idx], words[idx + 1], third_word), 32) + idx

    def get_trigram(entry: Column) -> Column:
        idx = entry.bitwiseAND(2**32 - 1).cast("int")
        return struct(F.slice(words, idx + 1, 3).alias("window"), idx.alias("at"))

    hashes = transform(F.slice(words, 3, size(words)), hash_trigram)
    candidates = transform(
        _keep_duplicate_keys(hashes, lambda entry: shiftright(entry, 32)), get_trigram
    )
    repeated = _keep_duplicate_keys(candidates, lambda entry: entry.window)
    positions = transform(repeated, lambda entry: sequence(entry.at, entry.at + 2))
    return size(array_distinct(flatten(positions)))


def _keep_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the entries whose key occurs more than once. Entries must sort by that key first."""

    def filter_to_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, idx: Column) -> Column:
            return key(entry).isin(
                key(get(sorted_entries, idx - 1)), key(get(sorted_entries, idx + 1))
            )

        return F.filter(sorted_entries, has_duplicate)

    return let(sort_array(entries), filter_to_duplicates)
