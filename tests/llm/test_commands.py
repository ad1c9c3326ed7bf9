"""Tests for the output of each corpus CLI command. All texts and secrets are synthetic."""

from __future__ import annotations

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderloom.llm import cli
from orderloom.llm.arrays import ids_to_bytes
from orderloom.llm.token_shards import TokenStore
from orderloom.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpora import sort_rows, generate_text
from tests.support import write_parquet

COLUMNS = {"doc_id": "bigint", "text": "string", "source": "string"}
MODEL = resolve_tokenizer_path("piece_bpe_32k.model")
TOKENIZER = resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture
def run(spark, tmp_path):
    """Append rows to the source as a new file, run a command, and return the output directory."""

    def run_command(command: str, rows, columns=COLUMNS) -> str:
        run_id = len(list(tmp_path.glob("source/*")))
        records = [dict(zip(columns, row)) for row in rows]
        write_parquet(tmp_path / "source" / f"{run_id}.parquet", records, columns)
        path_args = [
            "--source",
            str(tmp_path / "source"),
            "--output",
            str(tmp_path / str(run_id)),
        ]
        cli.run(spark, cli.parse_arguments([*command.split(), *path_args]))
        return path_args[-1]

    return run_command


@pytest.mark.parametrize(
    ("command", "texts", "shown", "expected"),
    [
        ("quality", [generate_text(1), "Too short."], "doc_id", [0]),
        ("dedup", ["One", "one", "two"], "doc_id", [1, 2]),
        ("near-dedup --shingle-words 1", ["a b c", "c b a", "other"], "doc_id", [0, 2]),
        ("sanitise", ["to a@b.cd", "clean"], "text", ["clean", "to [EMAIL]"]),
        ("secrets", ["token=Zk81mQp03LxV77"], "findings.verdict", [["live"]]),
        (f"count-tokens --model {MODEL}", ["", "a"], "n_tokens", [0, 1]),
    ],
    ids=["quality", "dedup", "near-dedup", "sanitise", "secrets", "count-tokens"],
)
def test_document_command_writes_expected_output(
    spark, run, command, texts, shown, expected
):
    output_df = spark.read.parquet(run(command, enumerate(texts)))
    assert sorted(row[0] for row in output_df.select(shown).collect()) == expected


def test_token_ids_are_encoded_stored_and_packed(spark, run):
    ids = [*Tokenizer.from_file(TOKENIZER).encode(text := "One small step").ids, 9]
    piece_ids = SentencePieceProcessor(model_file=MODEL).encode(
        text, add_bos=True, add_eos=True
    )
    encoded_dir = run(f"encode --model {MODEL}", [(1, text)])
    assert spark.read.parquet(encoded_dir).first().ids == ids_to_bytes(*piece_ids)
    store_dir = run(f"store-tokens --tokenizer {TOKENIZER} --end-id 9", [])
    assert TokenStore(spark, store_dir).documents().first().ids == ids_to_bytes(*ids)
    packed_dir = run(f"pack --tokenizer {TOKENIZER} --end-id 9", [(2, text)])
    assert [row.ids for row in spark.read.parquet(packed_dir).collect()] == [
        ids_to_bytes(*ids, *ids)
    ]


def test_duplicate_index_persists_across_runs(spark, run, tmp_path):
    run(command := f"index-copies --index {tmp_path / 'index'}", [(1, "One")])
    result_df = spark.read.parquet(run(command, [(2, "one")]))
    assert sort_rows(result_df.select("doc_id", "keep_id").collect()) == [
        (1, 2),
        (2, 2),
    ]


def test_chats_command_groups_messages_into_conversations(spark, run):
    columns = {"message_id": "bigint"} | dict.fromkeys(
        ("scope", "sent", "role", "text"), "string"
    )
    rows = [
        (1, "list", "09:00", "user", "Why?"),
        (2, "list", "10:00", "assistant", "> Why?\nSo."),
    ]
    assert spark.read.parquet(run("chats", rows, columns)).first().message_ids == [1, 2]


def test_raises_if_output_exists(run, tmp_path):
    (tmp_path / "0").mkdir()
    with pytest.raises(FileExistsError):
        run("dedup", [])
