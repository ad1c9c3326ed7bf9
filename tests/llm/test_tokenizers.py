"""Test that encoding, decoding and token counts exactly match the reference tokenizer libraries."""

from __future__ import annotations

import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from orderloom.llm import piece_codec, queries, words
from orderloom.llm.arrays import ids_to_bytes
from orderloom.llm.piece_codec import PieceCodec, decode_documents, encode_documents
from orderloom.llm.token_counts import count_tokens
from orderloom.llm.tokenizing import DocumentEncoder, read_tokenizer
from orderloom.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from tests.llm.corpora import (
    corpus,
    sort_rows,
    noise,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)

MODEL = resolve_tokenizer_path(queries.PIECE_MODEL)
# Appending this field to a serialized model overrides its model type to unigram.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=MODEL, add_bos=True, add_eos=True)


@pytest.fixture(scope="module")
def codec() -> PieceCodec:
    return PieceCodec(Vocabulary.read(MODEL))


@pytest.mark.parametrize("longest_run", [0, 7, 10**6], ids=["heap", "both", "passes"])
def test_bpe_merges_match_sentencepiece(codec, library, monkeypatch, longest_run):
    monkeypatch.setattr(piece_codec, "MAX_VECTOR_RUN", longest_run)
    runs = [
        unit * count + "x"
        for unit in (" ", "a", "ab", "-", "= ")
        for count in range(70)
    ]
    texts = [*runs, *map(noise, range(2000)), generate_text(1).replace(" ", ""), ""]
    expected = [ids_to_bytes(*ids) for ids in library.encode(texts)]
    assert codec.encode(pa.array(texts)).to_pylist() == expected


@examples(max_examples=100, deadline=None, derandomize=True)
@given(st.lists(st.text(), min_size=1))
def test_arbitrary_text_round_trip_matches_sentencepiece(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    expected = library.encode(texts)
    assert ids.to_pylist() == [ids_to_bytes(*row) for row in expected]
    assert codec.decode(ids).to_pylist() == library.decode(expected)


def test_decoding_random_ids_matches_sentencepiece(codec, library):
    rng = random.Random(1)
    byte_token_ids = [3 + byte for byte in "é▁ \U0001f600".encode()]
    candidate_ids = [0, 1, 2, 259, 261, 262, 28705, 31999, 258, *byte_token_ids]
    rows = [rng.choices(candidate_ids, k=rng.randint(1, 7)) for _ in range(5000)]
    decoded = codec.decode(pa.array([ids_to_bytes(*row) for row in rows]))
    assert decoded.to_pylist() == library.decode(rows)


def test_edge_case_round_trip_matches_sentencepiece(spark, library):
    rows = make_edge_case_rows()
    encoded_df = encode_documents(corpus(spark, rows), MODEL)
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert sort_rows(encoded_df.collect()) == sort_rows(
        (doc_id, ids_to_bytes(*ids)) for doc_id, ids in expected
    )
    decoded = decode_documents(encoded_df, MODEL).collect()
    assert sort_rows(decoded) == sort_rows(
        (doc_id, library.decode(ids)) for doc_id, ids in expected
    )
    assert encode_documents(corpus(spark, []), MODEL, decode=True).count() == 0


def test_round_trip_query_digests_match_sentencepiece(spark, data_dirs, library):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode(text)
        payloads = (ids_to_bytes(*ids), library.decode(ids).encode())
        return doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads)

    result = queries.sentencepiece_round_trip(spark, data_dirs["sample"]).collect()
    assert sort_rows(result) == sort_rows(
        build_expected_row(*row) for row in load_sample_rows(data_dirs["sample"])
    )


def test_bpe_encoder_rejects_unigram_model(spark, tmp_path):
    (tmp_path / "unigram.model").write_bytes(
        Path(MODEL).read_bytes() + UNIGRAM_MODEL_TYPE_BYTES
    )
    with pytest.raises(ValueError, match="not a BPE model"):
        encode_documents(corpus(spark, []), str(tmp_path / "unigram.model"))


@pytest.mark.parametrize("memo_bytes", [0, 2**20], ids=["forgetting", "remembering"])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, memo_bytes, monkeypatch):
    monkeypatch.setattr(words, "_MEMO_BYTES", memo_bytes)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encode = DocumentEncoder(read_tokenizer(resolve_tokenizer_path(name)), end_id=9)
    latin_texts = [
        "_a x_ _. _#\n_b.\n_\nc_\n".replace("_", chr(code_point))
        for code_point in range(0x250)
    ]
    for texts in (
        latin_texts,
        ["", *map(noise, range(3000))],
        [generate_text(1), "", "'s 'S I'll'd"],
    ):
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert encode(pa.array(texts)).to_pylist() == [
            ids_to_bytes(*row.ids, 9) for row in expected
        ]


def test_rejects_tokenizer_that_cannot_encode_words_independently(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="independently"):
        read_tokenizer(str(tmp_path / "prefixed.json"))


def count_unigram_tokens(scores: dict[str, float], rows: list[tuple]) -> list[tuple]:
    """Count tokens with the Unigram model of the `tokenizers` library."""
    fallback_pieces = [
        (name, 0.0) for name in ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    ]
    pieces = [(piece.replace(" ", "▁"), score) for piece, score in scores.items()]
    tokenizer = Tokenizer(
        models.Unigram(fallback_pieces + pieces, unk_id=0, byte_fallback=True)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex("▁+"), "merged_with_next")

    def count(text: str) -> int:
        return len(tokenizer.encode(f" {text}".replace(" ", "▁")).ids) if text else 0

    return sort_rows(
        (doc_id, len((text or "").encode()), count(text)) for doc_id, text in rows
    )


def test_edge_case_token_counts_match_unigram_tokenizer(spark):
    # The `tokenizers` library would treat literal text such as "<0x41>" as a byte fallback token.
    rows = [
        (doc_id, text and text.replace("<0x", "<x"))
        for doc_id, text in make_edge_case_rows()
    ]
    scores = Vocabulary.read(MODEL).scores
    counts_df = count_tokens(corpus(spark, rows), scores)
    assert sort_rows(counts_df.collect()) == count_unigram_tokens(scores, rows)
    assert count_tokens(corpus(spark, []), scores).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_tie_breaking_matches_unigram_tokenizer(spark, seed):
    # Scoring each piece as its negative length makes all segmentations of a word tie.
    rng = random.Random(seed)
    pieces = {
        "a",
        "b",
        " ",
        *("".join(rng.choices("abc", k=2 + n % 4)) for n in range(30)),
    }
    scores = {piece: -float(len(piece)) for piece in sorted(pieces)}
    rows = [(n, "".join(rng.choices("aaabbbcé ", k=n % 30))) for n in range(1000)]
    counts_df = count_tokens(corpus(spark, rows), scores)
    assert sort_rows(counts_df.collect()) == count_unigram_tokens(scores, rows)


def test_token_count_query_matches_unigram_tokenizer(spark, data_dirs):
    actual = queries.unigram_token_counts(spark, data_dirs["sample"]).collect()
    rows = load_sample_rows(data_dirs["sample"])
    assert sort_rows(actual) == count_unigram_tokens(
        Vocabulary.read(MODEL).scores, rows
    )
