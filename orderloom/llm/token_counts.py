"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a word. The Viterbi recursion over these
matches tracks only the best score and its token count, so no path is stored or backtracked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderloom.llm.arrays import blocks, flatten_bytes, lengths_to_offsets
from orderloom.llm.documents import doc_id, valid_utf8_text
from orderloom.llm.vocabulary import SPACE_MARK, normalize
from orderloom.llm.words import WordCache, split_words

# Subtracted from the lowest piece score to score an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10.0


def count_tokens(docs: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` using a unigram vocabulary with byte fallback.

    `scores` maps pieces to their scores, as in `Vocabulary.scores`. Counts match the Unigram model
    of the `tokenizers` library: ties between paths are broken by the longer final piece, and an
    unknown character counts as one token per byte. BOS and EOS tokens are not counted.

    Rows are processed independently, without a shuffle, so null and duplicate ids pass through. A
    null or empty text has 0 tokens, and runtime is linear in text length.
    """

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cache = WordCache(ViterbiCounter(scores).count_words)
        for block in blocks(batches):
            words, doc_word_offsets = split_words(normalize(block["text"]))
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_bytes": pc.binary_length(block["text"]).cast(pa.int64()),
                    "n_tokens": np.diff(
                        lengths_to_offsets(cache(words).to_numpy())[doc_word_offsets]
                    ),
                }
            )

    texts = docs.select(doc_id(), valid_utf8_text())
    return texts.mapInArrow(
        count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


class ViterbiCounter:
    """Count the tokens in a word's highest-scoring segmentation."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score, 1))
        self._pieces.make_automaton()

    def count_words(self, words: pa.Array) -> pa.Array:
        self._admit(set(flatten_bytes(words)[0].tobytes().decode()))
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False)
        return pa.array(np.fromiter(map(self._count, texts), np.int64, len(texts)))

    def _admit(self, characters: set[str]) -> None:
        """Add unknown characters to the automaton so that every position is reachable."""
        for character in characters:
            if character not in self._pieces:
                n_bytes = len(character.replace(" ", SPACE_MARK).encode())
                self._pieces.add_word(character, (1, self._unknown_score, n_bytes))
        self._pieces.make_automaton()

    def _count(self, word: str) -> int:
        # Entry i describes the best path ending at character i; the extra last entry is the empty path.
        best_scores = [-math.inf] * len(word) + [0.0]
        token_counts = [0] * (len(word) + 1)
        # Matches are ordered by end position, longest first, so strict `>` keeps the longer on ties.
        for end, (length, score, n_tokens) in self._pieces.iter(word):
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end] = score
                token_counts[end] = token_counts[end - length] + n_tokens
        return token_counts[len(word) - 1]
