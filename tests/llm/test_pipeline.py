"""End-to-end tests for the corpus pipeline stages, including edge-case input."""

from __future__ import annotations

from zlib import crc32

import pytest

import corpus_pipeline
from orderloom.sources.formats import store
from tests.llm.corpora import corpus, sort_rows, make_edge_case_rows, generate_text
from tests.llm.test_packing import validate_sequences, expected_chunks
from tests.support import write_parquet

COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "source": "string",
    "n_chars": "bigint",
}


def test_removes_low_quality_docs_duplicates_and_pii_before_packing(spark, tmp_path):
    # The email address is synthetic.
    long_text = generate_text(1, 4000)
    template = f"{generate_text(2)} Ask {{}} now."
    texts = [
        generate_text(3),
        "Too short.",
        generate_text(4).replace(" ", "### "),
        generate_text(3).lower(),
        long_text,
        long_text + " More.",
        template.format("ann@example.org"),
        None,
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    write_parquet(tmp_path / "documents.parquet", rows, COLUMNS)
    packed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected = expected_chunks(
        [(3, texts[3]), (4, long_text), (6, template.format("[EMAIL]"))], 4096
    )
    assert sort_rows(row[:5] for row in packed_rows) == [
        (*row[:4], crc32(row[4])) for row in expected
    ]
    assert len(validate_sequences(packed_rows, 4096)) == -(
        -sum(row.length for row in packed_rows) // 4096
    )


def test_resume_skips_completed_stages_and_ignores_stale_output(
    spark, tmp_path, monkeypatch
):
    started_stages, failing_stages = [], set()

    def make_stage(name):
        def stage(spark, docs, sf_dir):
            started_stages.append(name)
            if name in failing_stages:
                raise ConnectionError("storage is gone")
            return docs

        return name, stage

    def run_pipeline(text, **options):
        write_parquet(
            tmp_path / text / "documents.parquet",
            [{"doc_id": 1, "text": text}],
            COLUMNS,
        )
        return corpus_pipeline.run(
            spark, str(tmp_path / text), str(tmp_path / "out"), **options
        )

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, "abc")))
    run_pipeline("old")
    failing_stages.add("b")
    with pytest.raises(ConnectionError):
        run_pipeline("new")
    failing_stages.clear()
    assert run_pipeline("new", resume=True).first().text == "new"
    assert started_stages == [*"abc", *"ab", *"bc"]


def test_recomputes_n_chars_for_masked_text(spark):
    rows = [(1, "to a@b.cd", 9), (2, "clean", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    masked_df = corpus_pipeline.mask_personal_data(spark, docs, "")
    assert sort_rows(masked_df.collect()) == [(1, "to [EMAIL]", 10), (2, "clean", None)]


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    docs = input_df = corpus(spark, make_edge_case_rows())
    for name, stage in filter_stages:
        docs = store(stage(spark, docs, ""), str(tmp_path / name))
        assert docs.dtypes == input_df.dtypes
    first_chunks = (
        pack_stage(spark, docs, "").filter("piece = 0").select("doc_id").collect()
    )
    assert [row[0] for row in sort_rows(first_chunks) if row[0] not in (5, 6)] == [
        -5,
        7,
        7,
        None,
    ]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, stage):
    assert stage(spark, corpus(spark, []), "").collect() == []
