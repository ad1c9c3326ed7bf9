"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Outputs
are written to Parquet and read back, so losing an executor only reruns tasks of the current stage.
All stages but the last preserve arbitrary input columns and return empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from orderloom.llm.documents import read_corpus
from orderloom.llm.exact_dedup import drop_exact_duplicates
from orderloom.llm.quality import drop_low_quality
from orderloom.llm.queries import build_packing_plan
from orderloom.llm.sanitising import sanitise
from orderloom.llm.simhash import drop_near_duplicates
from orderloom.schema import make_unique_column_name
from orderloom.sources.files import Location, join_uri
from orderloom.sources.formats import read_table, store
from orderloom.sources.scratch import make_scratch_uri


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null or empty text; keep duplicates."""
    return drop_low_quality(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the row with the highest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (SimHash Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and terms that reveal it, and update `n_chars`. No rows are dropped."""
    spans_column = make_unique_column_name(docs.columns, "spans")
    masked = sanitise(docs, spans_column=spans_column)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(size(spans_column) > 0, length).otherwise(col("n_chars"))
        masked = masked.withColumn("n_chars", n_chars)
    return masked.drop(spans_column)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its position in a sequence of at most 4,096 tokens."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_uri: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the output of the last stage.

    Each stage writes to `<output_uri>/<stage name>`, by default in the cluster's shared scratch
    directory. Packed chunks reference the text in the `pii` output. With `resume`, a failed run
    continues after its last completed stage; the input must not have changed between runs.
    """
    docs = read_corpus(spark, sf_dir)
    root_uri = output_uri or make_scratch_uri(spark, "corpus")
    # Later stages may have stale output from an older run; only this count shows which are current.
    progress_file = Location(spark, join_uri(root_uri, "_finished_stages"))
    completed_stages = int(progress_file.read_text() or 0) if resume else 0
    progress_file.write_text(str(completed_stages))
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        if stage_number <= completed_stages:
            docs = read_table(spark, join_uri(root_uri, name))
        else:
            docs = store(stage(spark, docs, sf_dir), join_uri(root_uri, name))
            progress_file.write_text(str(stage_number))
    return docs
