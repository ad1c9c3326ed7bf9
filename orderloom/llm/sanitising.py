"""Redact personally identifiable information (PII) and the terms that could disclose it.

Uses the disclosure metric from Sánchez and Batet, "C-sanitized: a privacy model for document
redaction and sanitization" (2016). An entity `c` has information content `IC = -log p(c)`, of which
a term `t` discloses the pointwise mutual information `PMI = log p(c | t) - log p(c)`. Both are
estimated from corpus-wide document frequencies, where `c` and `t` co-occur if they appear in the
same document. In documents that mention an entity, a term above the disclosure threshold is replaced
with a safe generalisation, or redacted if there is none.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    exp,
    explode,
    explode_outer,
    left,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    sha2,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from orderloom.llm.documents import doc_key, valid_utf8_text, text_or_empty
from orderloom.llm.expressions import let
from orderloom.llm.personal_data import ENTITY_PREFILTER_REGEX, Span, find_entities
from orderloom.operators.joins import broadcast_if_small, skew_aware_join
from orderloom.schema import quoted, make_unique_column_name
from orderloom.sources.scratch import checkpoint, staged

REDACTION_MARKER = "[REMOVED]"

# If an entity has at most this many revealing terms, they are replicated to all its documents.
# Larger sets are semi-joined with each document's own terms.
MAX_COPIED_TERMS = 256
# Number of most frequent terms whose counts are broadcast; the rest are joined later.
BROADCAST_COUNTS = 100_000

_TERM_REGEX = r"[\p{L}\p{M}]+"
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
_MENTIONS_TYPE = "struct<entities: array<string>, terms: array<string>>"


def first_letters(term: Column) -> Column:
    """Generalise a term to its first three letters, or return null if it has three or fewer."""
    return when(length(term) > 3, concat(left(term, lit(3)), lit("…")))


@dataclass(frozen=True)
class DisclosurePolicy:
    """Disclosure threshold and generalisation rules for revealing terms.

    A term reveals an entity if its PMI / IC ratio exceeds `max_disclosure`, regardless of where it
    appears in the entity's documents. `broader` lists functions that return increasingly general
    forms of a lower-case term, such as taxonomy lookups.
    """

    max_disclosure: float = 0.8
    broader: Sequence[Callable[[Column], Column]] = (first_letters,)

    def forms(self, terms: Column) -> Column:
        """Return the distinct terms of an array together with their generalisations."""

        def add_generalisations(distinct_terms: Column) -> Column:
            generalised = (
                transform(distinct_terms, lambda term: generalise(term))
                for generalise in self.broader
            )
            return array_distinct(concat(distinct_terms, *generalised))

        return let(array_distinct(terms), add_generalisations)


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return `doc_key`, hashed `entities` and all `terms` for each row that may contain an entity."""

    def extract_mentions(text: str) -> tuple[list[str], list[str]]:
        entities = find_entities(text)
        terms = {term.lower() for term in regex.findall(_TERM_REGEX, text)}
        if entities:
            # Letters adjacent to an entity are replaced as a separate term.
            terms.update(term.value for term in _find_non_entity_terms(text, entities))
        return sorted({f"{entity.kind}:{entity.value}" for entity in entities}), sorted(
            terms
        )

    mentions_col = _make_rowwise_udf(extract_mentions, _MENTIONS_TYPE)(
        valid_utf8_text()
    )
    mentions = docs.where(_may_have_entity()).select(
        doc_key(), mentions_col.alias("found")
    )
    digests = transform("found.entities", lambda entity: unhex(sha2(entity, 256)))
    return mentions.select("doc_key", digests.alias("entities"), "found.terms")


def compute_disclosures(
    docs: DataFrame,
    mentions: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    above: float = -math.inf,
) -> DataFrame:
    """Return the `disclosure` score (PMI / IC) for each co-occurring `entity` and `term`.

    Every entity is scored, even if it occurs only once. `p(c | t)` is smoothed by adding `p(c)` to
    the term's count: a single co-occurrence with a frequent entity may be chance, while one with a
    rare entity gets almost full weight. An entity present in every document scores 0.

    Entities with identical document sets have identical scores, so the one with the smallest digest
    represents them all. Only scores greater than `above` are returned, which allows most pairs to
    be pruned before counting.
    """
    entity_probability = col("with_entity") / docs.count()
    information_content = -log(entity_probability)
    doc_frequencies = broadcast_if_small(
        _compute_document_frequencies(docs, mentions, policy)
    )
    frequent_terms = broadcast(
        doc_frequencies.orderBy(desc("with_term"), "term").limit(BROADCAST_COUNTS)
    )
    # A more frequent term cannot reach the threshold, even if it is in all the entity's documents.
    max_doc_frequency = col("with_entity") * exp((1 - above) * information_content)
    cooccurrences = checkpoint(
        _join_entity_terms(mentions, _select_representative_entities(mentions), policy)
        .join(frequent_terms, "term", "left")
        .where(coalesce("with_term", lit(0)) <= max_doc_frequency)
        .groupBy("entity", "with_entity", "term")
        .agg(count("*").alias("with_both"))
    )
    pmi = information_content + log(
        col("with_both") / (col("with_term") + entity_probability)
    )
    disclosure = coalesce(try_divide(pmi, information_content), lit(0.0))
    scores = skew_aware_join(cooccurrences, doc_frequencies, "term").select(
        "entity", "term", disclosure.alias("disclosure")
    )
    return scores.where(col("disclosure") > above)


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    spans_column: str = "spans",
) -> DataFrame:
    """Return every row with its `text` sanitised, plus the replaced spans of the original text.

    Entity spans are listed first, in `find_entities` order, and become `[EMAIL]`, `[IP]`, `[CARD]`
    or `[PHONE]`; overlapping entities are replaced together. Revealing terms follow, ordered by
    start offset, with kind `term`. A disclosure equal to the threshold is allowed.

    Texts without an entity, including null and empty ones, are unchanged and never shuffled. Null
    ids and duplicate rows are processed normally. Other columns are preserved, except that an
    existing `spans_column` is overwritten. Empty input returns no rows.
    """
    key_column, terms_column, result_column = (
        make_unique_column_name(docs.columns, stem)
        for stem in ("key", "terms", "result")
    )
    with staged(find_mentions(docs)) as mentions:
        disclosures = checkpoint(
            compute_disclosures(docs, mentions, policy, above=policy.max_disclosure)
        )
        revealing_terms = _revealing_terms_by_document(mentions, disclosures, policy)
        replacements = broadcast_if_small(
            _collect_replacements(revealing_terms, policy).toDF(
                key_column, terms_column
            )
        )

    sanitise_udf = _make_rowwise_udf(
        _sanitise_text, f"struct<text: string, spans: {_SPANS_TYPE}>"
    )
    candidate_docs = docs.where(_may_have_entity()).withColumn(key_column, doc_key())
    sanitised_docs = (
        skew_aware_join(candidate_docs, replacements, key_column)
        .withColumn(result_column, sanitise_udf(valid_utf8_text(), terms_column))
        .withColumns(
            {"text": col(result_column).text, spans_column: col(result_column).spans}
        )
    )
    clean_docs = docs.where(~_may_have_entity()).withColumn(
        spans_column, array().cast(_SPANS_TYPE)
    )
    return clean_docs.union(sanitised_docs.select(*map(quoted, clean_docs.columns)))


def _may_have_entity() -> Column:
    return text_or_empty().rlike("[@0-9]") & text_or_empty().rlike(
        ENTITY_PREFILTER_REGEX
    )


def _explode_entities(mentions: DataFrame) -> DataFrame:
    return mentions.select("doc_key", explode("entities").alias("entity"))


def _select_representative_entities(mentions: DataFrame) -> DataFrame:
    """Return `doc_key`, `entity` and `with_entity` for one entity per distinct document set.

    This way, a list of addresses that occur nowhere else is joined with its terms only once.
    """
    doc_entities = _explode_entities(mentions)
    hash_sums = (
        F.sum(xxhash64(lit(seed), "doc_key").cast("decimal(28)")) for seed in (0, 1)
    )
    representatives = (
        doc_entities.groupBy("entity")
        .agg(count("*").alias("with_entity"), struct(*hash_sums).alias("documents"))
        .groupBy("with_entity", "documents")
        .agg(F.min("entity").alias("entity"))
        .drop("documents")
    )
    return skew_aware_join(
        doc_entities, broadcast_if_small(representatives), "entity", "inner"
    ).distinct()


def _join_entity_terms(
    mentions: DataFrame, doc_entities: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Join each document-entity pair with every `term` in the document, including generalisations."""
    doc_terms = mentions.select("doc_key", policy.forms(col("terms")).alias("term"))
    joined = skew_aware_join(
        doc_terms, broadcast_if_small(doc_entities), "doc_key", "inner"
    )
    return joined.withColumn("term", explode_outer("term")).dropna(subset="term")


def _compute_document_frequencies(
    docs: DataFrame, mentions: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Count the documents containing each `term` across the whole corpus."""
    terms = regexp_extract_all(lower(text_or_empty()), lit(_TERM_REGEX), 0).alias(
        "terms"
    )
    doc_terms = (
        docs.where(~_may_have_entity()).select(terms).union(mentions.select("terms"))
    )
    exploded_terms = doc_terms.select(explode(policy.forms(col("terms"))).alias("term"))
    return exploded_terms.groupBy("term").agg(count("*").alias("with_term"))


def _revealing_terms_by_document(
    mentions: DataFrame, disclosures: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Pair each `doc_key` with the terms that reveal its entities.

    For entities with more than `MAX_COPIED_TERMS` terms, only those in the document are returned.
    This limits join fan-out: an entity in a common footer can have many documents and many terms.
    """
    doc_entities = _explode_entities(mentions)
    term_counts = disclosures.groupBy("entity").count()
    disclosed_entities = checkpoint(
        skew_aware_join(
            doc_entities.distinct(), term_counts, "entity", "inner", doc_entities
        )
    )
    has_many_terms = col("count") > MAX_COPIED_TERMS
    revealing_terms = skew_aware_join(
        disclosed_entities.where(~has_many_terms), disclosures, "entity", "inner"
    ).select("doc_key", "term")
    if disclosed_entities.where(has_many_terms).count():
        doc_terms = _join_entity_terms(
            mentions, disclosed_entities.where(has_many_terms).drop("count"), policy
        )
        matched = skew_aware_join(
            doc_terms, disclosures, ["entity", "term"], "left_semi"
        )
        revealing_terms = revealing_terms.unionByName(matched.drop("entity"))
    return revealing_terms


def _collect_replacements(terms: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Collect each document's revealing terms with their candidate replacement `forms`."""

    def build_replacement(term: Column) -> Column:
        forms = array(
            *(generalise(term) for generalise in policy.broader), lit(REDACTION_MARKER)
        )
        return struct(term.alias("term"), array_compact(forms).alias("forms"))

    return terms.groupBy("doc_key").agg(
        transform(collect_set("term"), build_replacement)
    )


def _find_non_entity_terms(text: str, entities: Sequence[Span]) -> list[Span]:
    """Return the lower-cased terms that lie outside all entity spans."""
    terms, position = [], 0
    for start, end in sorted((entity.start, entity.end) for entity in entities) + [
        (len(text), 0)
    ]:
        matches = regex.finditer(
            _TERM_REGEX, text, pos=position, endpos=max(start, position)
        )
        terms += [Span("term", *match.span(), match[0].lower()) for match in matches]
        position = max(position, end)
    return terms


def _sanitise_text(
    text: str, replacements: Sequence[Mapping] | None
) -> tuple[str, list[tuple]]:
    entities = find_entities(text)
    spans = [entity._replace(value=f"[{entity.kind.upper()}]") for entity in entities]
    if forms_by_term := {entry["term"]: entry["forms"] for entry in replacements or ()}:
        spans += [
            term._replace(
                value=next(
                    form
                    for form in forms_by_term[term.value]
                    if form not in forms_by_term
                )
            )
            for term in _find_non_entity_terms(text, entities)
            if term.value in forms_by_term
        ]
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += [text[position : span.start], span.value]
        position = max(position, span.end)
    return "".join([*parts, text[position:]]), [span[:3] for span in spans]


def _make_rowwise_udf(function: Callable, result_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies a Python function to each row of a batch."""
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def apply(*columns: pa.Array) -> pa.Array:
        rows = zip(*columns)
        return pa.array(
            [function(*(cell.as_py() for cell in row)) for row in rows], arrow_type
        )

    # Mark as nondeterministic so the optimizer does not duplicate the call in filters and projections.
    return arrow_udf(apply, data_type).asNondeterministic()
