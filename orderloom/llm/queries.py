"""Run each corpus operator with production parameters on the documents in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2

from orderloom.llm.documents import read_corpus
from orderloom.llm.exact_dedup import DuplicateIndex
from orderloom.llm.expressions import count_where, format_spans
from orderloom.llm.packing import tokenize_and_chunk, pack_pieces
from orderloom.llm.personal_data import ENTITY_KINDS
from orderloom.llm.piece_codec import encode_documents
from orderloom.llm.quality import score_quality
from orderloom.llm.sanitising import sanitise
from orderloom.llm.secret_scan import DETECTORS, scan_secrets
from orderloom.llm.simhash import find_near_duplicates
from orderloom.llm.token_counts import count_tokens
from orderloom.llm.token_shards import write_token_store
from orderloom.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from orderloom.sources.datasets import dataset_uri
from orderloom.sources.scratch import make_scratch_uri

PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 4096


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's PII spans and the terms that would reveal that PII."""
    sanitised = sanitise(read_corpus(spark, data_dir).select("doc_id", "text"))
    entities = F.filter("spans", lambda span: span.kind != "term")
    return sanitised.select(
        "doc_id",
        *(_count_spans("spans", kind) for kind in ENTITY_KINDS),
        sha2(format_spans(entities), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        _count_spans("spans", "term"),
        sha2("text", 256).alias("sanitised_sha256"),
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_corpus(spark, data_dir)
    return encode_documents(
        docs, resolve_tokenizer_path(PIECE_MODEL), decode=True
    ).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the corpus as wavelet matrices, read it back and checksum each document's token ids."""
    docs = read_corpus(spark, data_dir)
    store_uri = make_scratch_uri(spark, "tokens")
    store = write_token_store(
        docs, store_uri, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    return store.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return build_packing_plan(read_corpus(spark, data_dir))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Pack documents into 4,096-token sequences, replacing each chunk's ids with a checksum."""
    chunks = tokenize_and_chunk(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), 1, SEQUENCE_TOKENS
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the documents into a new deduplication index and map each to its canonical copy."""
    source_uri = dataset_uri(data_dir, "documents")
    index_uri = make_scratch_uri(spark, "duplicates")
    verdicts = DuplicateIndex(spark, source_uri, index_uri).catch_up().verdicts()
    digest = lower(F.hex("digest")).alias("text_sha256")
    return verdicts.select("doc_id", "keep_id", "group_size", "kept", digest)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's secrets, with `doc_id` as repository and `source` as owner."""
    scanned = scan_secrets(read_corpus(spark, data_dir), col("doc_id"), col("source"))
    base_findings = F.filter("findings", lambda finding: finding.base)
    return scanned.select(
        "doc_id",
        *(
            _count_spans("findings", detector.kind)
            for detector in DETECTORS
            if detector.base
        ),
        sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
        *(
            _count_spans("findings", verdict, "verdict")
            for verdict in ("live", "example")
        ),
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, using the model's pieces and scores as a unigram vocabulary."""
    vocabulary = Vocabulary.read(resolve_tokenizer_path(PIECE_MODEL))
    return count_tokens(read_corpus(spark, data_dir), vocabulary.scores)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, label model score and keep/drop decision."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = score_quality(read_corpus(spark, data_dir))
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum document id in its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of 2.
    """
    components = find_near_duplicates(
        read_corpus(spark, data_dir), shingle_words=3, max_distance=2
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return components.select("doc_id", fingerprint_hex, "component_id")


def _count_spans(spans_col: str, value: str, field: str = "kind") -> Column:
    return count_where(spans_col, lambda span: span[field] == value).alias(f"n_{value}")
