"""Locate tokenizer files and load the vocabulary of a SentencePiece model."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

# SentencePiece encodes spaces as this character and treats it as a space in input text.
SPACE_MARK = "▁"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece vocabulary with byte fallback. Pieces use spaces instead of `SPACE_MARK`."""

    size: int
    ids: Mapping[str, int]
    scores: Mapping[str, float]
    byte_ids: tuple[int, ...]
    begin_id: int
    end_id: int
    unknown_id: int
    unknown_text: str

    @classmethod
    def read(cls, model_path: str) -> Vocabulary:
        """Load a model, raising `ValueError` if it cannot tokenize words independently."""
        model = SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = {
            model.id_to_piece(token_id).replace(SPACE_MARK, " "): token_id
            for token_id in range(model.vocab_size())
            if not any(is_special(token_id) for is_special in special_checks)
        }
        byte_ids = tuple(model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256))
        probe = "  Aﬁ\t\u00a0e\u0301  "
        if model.normalize(probe) != f" {probe}".replace(" ", SPACE_MARK):
            raise ValueError(
                f"{model_path} must add a leading space and change nothing else"
            )
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{model_path} has no byte fallback")
        if any(" " in piece.lstrip(" ") for piece in ids):
            raise ValueError(f"{model_path} has pieces that span several words")
        return cls(
            size=model.vocab_size(),
            ids=ids,
            scores={
                piece: model.get_score(token_id) for piece, token_id in ids.items()
            },
            byte_ids=byte_ids,
            begin_id=model.bos_id(),
            end_id=model.eos_id(),
            unknown_id=model.unk_id(),
            unknown_text=model.decode([model.unk_id()]),
        )


def normalize(texts: pa.Array) -> pa.Array:
    """Replace `SPACE_MARK` with spaces and prepend one to non-empty texts to match `Vocabulary`."""
    prefixed = pc.binary_replace_slice(
        pc.replace_substring(texts, SPACE_MARK, " "), 0, 0, " "
    )
    return pc.if_else(pc.equal(texts, ""), texts, prefixed)
