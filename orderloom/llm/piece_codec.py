"""Encode and decode text with a SentencePiece BPE model, using vectorised merges.

All words in a block are stored in one flat symbol array. Each pass finds every word's best-ranked
pair with a segmented minimum, merges the leftmost such pair in all words at once, and compacts the
array. Words with no mergeable pairs are excluded from later passes. The token ids match those of
the `sentencepiece` library.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from sentencepiece import SentencePieceProcessor

from orderloom.llm.arrays import (
    TOKEN_ID_DTYPE,
    to_binary_array,
    blocks,
    flatten_bytes,
    flatten_ids,
    ids_to_bytes,
    lengths_to_offsets,
    iter_bounded_spans,
)
from orderloom.llm.documents import doc_id, valid_utf8_text
from orderloom.llm.vocabulary import Vocabulary, normalize
from orderloom.llm.words import WordCache, split_words

# The vectorised path needs one pass per merge, so words longer than this fall back to a heap that
# applies the merges in the same order.
MAX_VECTOR_RUN = 256

_NO_PAIR = 2**31 - 1
_CHUNK_BYTES = 2**18
_PROBE_TEXT = (
    "Tokenizers disagreeing unpredictably on extraordinarily     longwinded wordsalads"
)


def encode_documents(
    docs: DataFrame, model_path: str, decode: bool = False
) -> DataFrame:
    """Return `doc_id` and `ids` (including BOS and EOS), plus `decoded` text if `decode` is set.

    Rows are encoded independently, without a shuffle, so null and duplicate document ids pass
    through. Null or empty text yields only BOS and EOS. Rank ties go to the leftmost pair.
    """
    codec = _load_validated_codec(model_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(codec.encode_words)
        for block in blocks(batches):
            ids = codec.encode(block["text"], cache)
            decoded = {"decoded": codec.decode(ids)} if decode else {}
            yield pa.record_batch({"doc_id": block["doc_id"], "ids": ids, **decoded})

    schema = "doc_id long, ids binary" + (", decoded string" if decode else "")
    return docs.select(doc_id(), valid_utf8_text()).mapInArrow(encode_batches, schema)


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode `ids` and return `doc_id` and `text`. Null `ids` decode to an empty string."""
    codec = _load_validated_codec(model_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "ids"):
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "text": codec.decode(block["ids"])}
            )

    ids = coalesce("ids", lit(b"")).alias("ids")
    return encoded.select(doc_id(), ids).mapInArrow(
        decode_batches, "doc_id long, text string"
    )


class PieceCodec:
    """Array-backed BPE encoder and decoder.

    A symbol is a piece id, or the vocabulary size plus the code point of an out-of-vocabulary
    character.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        ids, self._size = vocabulary.ids, vocabulary.size
        self._begin = ids_to_bytes(vocabulary.begin_id)
        self._end = ids_to_bytes(vocabulary.end_id)
        self._byte_ids = np.array(vocabulary.byte_ids, TOKEN_ID_DTYPE)
        characters = sorted(
            (ord(piece), ids[piece]) for piece in ids if len(piece) == 1
        )
        self._code_points, self._character_ids = np.array(characters).T.copy()

        # Two pieces can merge if their concatenation is also a piece. Equal scores share a rank.
        scores = sorted(set(vocabulary.scores.values()), reverse=True)
        ranks = {score: rank for rank, score in enumerate(scores)}
        merges = sorted(
            (
                ids[piece[:i]] << 32 | ids[piece[i:]],
                ranks[vocabulary.scores[piece]],
                ids[piece],
            )
            for piece in ids
            for i in range(1, len(piece))
            if piece[:i] in ids and piece[i:] in ids
        )
        self._pairs, self._ranks, self._merged = np.array(merges).T.copy()

        bytes_by_id = {token_id: piece.encode() for piece, token_id in ids.items()}
        self._opens_word = np.zeros(self._size, bool)
        self._opens_word[
            [
                token_id
                for token_id in bytes_by_id
                if bytes_by_id[token_id].startswith(b" ")
            ]
        ] = True
        bytes_by_id |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(vocabulary.byte_ids)
        }
        bytes_by_id[vocabulary.unknown_id] = vocabulary.unknown_text.encode()
        self._spellings = pa.array(
            [bytes_by_id.get(token_id, b"") for token_id in range(self._size)]
        )

    def encode(self, texts: pa.Array, cache: WordCache | None = None) -> pa.Array:
        """Return the token ids of each text, including BOS and EOS."""
        words, word_offsets = split_words(normalize(texts))
        data, offsets = flatten_bytes((cache or self.encode_words)(words))
        ids = to_binary_array(data, offsets[word_offsets])
        return pc.binary_join_element_wise(self._begin, ids, self._end, b"")

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding in chunks that fit in the CPU cache."""
        spans = iter_bounded_spans(flatten_bytes(words)[1], _CHUNK_BYTES)
        chunks = [self._encode_chunk(words[start:stop]) for start, stop in spans]
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each row of token ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        tokens, offsets = flatten_ids(ids)
        data, byte_offsets = flatten_bytes(self._spellings.take(tokens))
        is_control = byte_offsets[1:] == byte_offsets[:-1]
        texts = []
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            # Control tokens produce no text, but a UTF-8 sequence must not span one.
            bounds = byte_offsets[
                [start, *(start + np.flatnonzero(is_control[start:stop])), stop]
            ].tolist()
            text = "".join(
                _decode_utf8(data[a:b].tobytes())
                for a, b in zip(bounds, bounds[1:])
                if a < b
            )
            has_prefix_space = (
                text
                and self._opens_word[tokens[start + is_control[start:stop].argmin()]]
            )
            texts.append(text[1:] if has_prefix_space else text)
        return pa.array(texts, pa.string())

    def _encode_chunk(self, words: pa.Array) -> pa.Array:
        data, _ = flatten_bytes(words)
        offsets = lengths_to_offsets(pc.utf8_length(words.cast(pa.string())).to_numpy())
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        idx = np.searchsorted(self._code_points, code_points).clip(
            max=len(self._code_points) - 1
        )
        is_piece = self._code_points[idx] == code_points
        symbols = np.where(is_piece, self._character_ids[idx], self._size + code_points)

        lengths = np.diff(offsets)
        is_long = lengths > MAX_VECTOR_RUN
        for word_idx in np.flatnonzero(is_long):
            self._merge_by_heap(symbols[offsets[word_idx] : offsets[word_idx + 1]])
        self._merge_by_passes(
            symbols, np.flatnonzero(~is_long.repeat(lengths)), lengths[~is_long]
        )

        # Byte fallback: encode out-of-vocabulary characters as one token per UTF-8 byte.
        utf8_widths = (
            1
            + (code_points >= 0x80).astype(np.int64)
            + (code_points >= 0x800)
            + (code_points >= 0x10000)
        )
        counts = np.where(is_piece, symbols >= 0, utf8_widths)
        ids = symbols.repeat(counts)
        ids[ids >= self._size] = self._byte_ids[data[~is_piece.repeat(utf8_widths)]]
        return to_binary_array(
            ids.astype(TOKEN_ID_DTYPE), lengths_to_offsets(counts)[offsets]
        )

    def _merges(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the merge rank and merged piece id for each pair of symbols."""
        pairs = left << 32 | right
        idx = np.searchsorted(self._pairs, pairs).clip(max=len(self._pairs) - 1)
        return (
            np.where(self._pairs[idx] == pairs, self._ranks[idx], _NO_PAIR),
            self._merged[idx],
        )

    def _merge_by_passes(
        self, symbols: np.ndarray, active: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge the words at the `active` indices in place, setting consumed symbols to -1."""
        ranks, merged = self._merges(
            symbols[active], symbols.take(active + 1, mode="clip")
        )
        ranks[lengths_to_offsets(lengths)[1:] - 1] = _NO_PAIR
        while len(lengths):
            starts = lengths_to_offsets(lengths)[:-1]
            # Pack the position into the low bits so the minimum is the leftmost best-ranked pair.
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(active)), starts)
            can_merge = best >> 32 != _NO_PAIR
            keep_mask = can_merge.repeat(lengths)
            idx = best[can_merge] & 0xFFFFFFFF
            starts = starts[can_merge]
            lengths = lengths[can_merge]
            symbols[active[idx]], symbols[active[idx + 1]] = merged[idx], -1
            keep_mask[idx + 1], ranks[idx] = False, _NO_PAIR
            for left, step in (
                (idx[idx > starts] - 1, 1),
                (idx[idx + 2 < starts + lengths], 2),
            ):
                pair = symbols[active[left]], symbols[active[left + step]]
                ranks[left], merged[left] = self._merges(*pair)
            keep_idx = np.flatnonzero(keep_mask)
            active = active[keep_idx]
            ranks = ranks[keep_idx]
            merged = merged[keep_idx]
            lengths = lengths - 1

    @cached_property
    def _by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self._pairs.tolist(), zip(self._ranks.tolist(), self._merged.tolist()))
        )

    def _merge_by_heap(self, word: np.ndarray) -> None:
        """Merge one long word in place using a heap, in the same order as `_merge_by_passes`."""
        symbols, heap = [-1, *word.tolist(), -1], []
        prev_idx = list(range(-1, len(word) + 1))
        next_idx = list(range(1, len(word) + 3))

        def get_pair_key(left: int) -> int:
            return symbols[left] << 32 | symbols[next_idx[left]]

        def push_candidate(left: int) -> None:
            if (pair := get_pair_key(left)) in self._by_pair:
                heapq.heappush(heap, (self._by_pair[pair][0], left, pair))

        for left in range(1, len(word)):
            push_candidate(left)
        while heap:
            _, left, pair = heapq.heappop(heap)
            if pair == get_pair_key(left):
                right = next_idx[left]
                symbols[left], symbols[right] = self._by_pair[pair][1], -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        word[:] = symbols[1:-1]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        escapes = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")
        return data.decode(errors="surrogateescape").translate(escapes)


def _load_validated_codec(model_path: str) -> PieceCodec:
    """Build the codec and check it against `sentencepiece` on a text with all zero-score pieces."""
    codec = PieceCodec(vocabulary := Vocabulary.read(model_path))
    model = SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
    probe = "".join(
        [
            _PROBE_TEXT,
            *(piece for piece, score in vocabulary.scores.items() if score == 0),
        ]
    )
    expected = ids_to_bytes(*model.encode(probe, add_bos=True, add_eos=True))
    if codec.encode(pa.array([probe]))[0].as_py() != expected:
        raise ValueError(f"{model_path} is not a BPE model, or has user-defined pieces")
    return codec
