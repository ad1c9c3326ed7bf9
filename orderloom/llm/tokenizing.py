"""Encode text as token ids using a byte-level BPE file from the `tokenizers` library."""

from __future__ import annotations

import json
import re
from array import array
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orderloom.llm.arrays import to_binary_array, flatten_bytes, ids_to_bytes
from orderloom.llm.words import WordCache, split_words

# Characters that always end a run of letters and never appear in special tokens.
_BOUNDARY_CHARS = b'\n!"#$%&()*,-.:;?'
# Latin-1 letters that can be normalized and lower-cased one character at a time.
_LETTERS_REGEX = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PROBE_TEXT = (
    "It's  Émile's,\n\n \tdon't: 12,345.6?! \u00a0 e\u0301 ΟΔΟΣ 日本語 a;b\nc  "
)


def read_tokenizer(path: str) -> str:
    """Return a tokenizer file's JSON, raising `ValueError` if it cannot encode word by word."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    probe = _PROBE_TEXT + " ".join(
        f"{token['content']} x" for token in config["added_tokens"]
    )
    expected_ids = (
        Tokenizer.from_str(tokenizer_json).encode(probe, add_special_tokens=False).ids
    )
    encoded_by_word = DocumentEncoder(tokenizer_json, 0)(pa.array([probe]))[0].as_py()
    if (
        config["truncation"]
        or config["padding"]
        or encoded_by_word != ids_to_bytes(*expected_ids, 0)
    ):
        raise ValueError(f"{path} does not encode words independently of each other")
    return tokenizer_json


class DocumentEncoder:
    """Encode texts like `Tokenizer.encode(text, add_special_tokens=False)` and append `end_id`."""

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end = ids_to_bytes(end_id)
        self._spellings = [self._spell(chr(code_point)) for code_point in range(256)]
        self._memo = WordCache(self._encode_words)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, doc_word_offsets = split_words(texts, _BOUNDARY_CHARS)
        data, offsets = flatten_bytes(self._memo(words))
        return pc.binary_join_element_wise(
            to_binary_array(data, offsets[doc_word_offsets]), self._end, b""
        )

    def _spell(self, character: str) -> str:
        """Normalize and pre-tokenize a character into the form the model receives."""
        if self._tokenizer.normalizer is not None:
            character = self._tokenizer.normalizer.normalize_str(character)
        parts = self._tokenizer.pre_tokenizer.pre_tokenize_str(character)
        return "".join(part for part, _ in parts)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words; runs of letters skip pre-tokenization, which dominates the runtime."""
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode

        def encode_word(word: str) -> list[int]:
            if _LETTERS_REGEX.fullmatch(word):
                return [token.id for token in tokenize(word.translate(self._spellings))]
            return encode(word, add_special_tokens=False).ids

        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False)
        return pa.array(
            [array("I", encode_word(word)).tobytes() for word in texts], pa.binary()
        )
