"""Word splitting and caching, so each distinct word is tokenized once per task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.arrays import to_binary_array, flatten_bytes

_MEMO_BYTES = 16 * 2**20


def split_words(
    texts: pa.Array, delimiters: bytes = b""
) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into words, and return the words and each text's offset into them.

    Splits occur before a space that follows a visible character, and before a delimiter that
    follows a Latin-1 letter. If newline is a delimiter, they also occur after a lone newline that
    precedes such a letter. Skipping a split is always safe, so any character that shares its lead
    byte with a Unicode space is treated as whitespace.
    """
    data, offsets = flatten_bytes(texts)
    is_split = np.zeros(len(data) + 1, bool)

    def lookback(indices: np.ndarray, distance: int) -> np.ndarray:
        return data.take(indices - distance, mode="clip")

    def follows_letter(indices: np.ndarray) -> np.ndarray:
        lower = lookback(indices, 1) | 0x20
        is_accented = (lookback(indices, 2) == 0xC3) & (lower != 0xB7)
        return is_accented | ((lower >= ord("a")) & (lower <= ord("z")))

    spaces = np.flatnonzero(data == ord(" "))
    lead = lookback(spaces, 3)
    is_split[spaces] = (
        (lookback(spaces, 1) > 0x20)
        & (lookback(spaces, 2) != 0xC2)
        & ((lead < 0xE1) | (lead > 0xE3))
    )
    if delimiters:
        is_delimiter = data.tobytes().translate(
            bytes(code in delimiters for code in range(256))
        )
        indices = np.flatnonzero(np.frombuffer(is_delimiter, bool))
        is_split[indices] = follows_letter(indices)
        newlines = indices[data[indices] == ord("\n")]
        is_lone = (lookback(newlines, 1) > 0x20) & (lookback(newlines, 1) < 0x7F)
        is_split[
            newlines[
                is_lone
                & follows_letter(newlines + 2 + (lookback(newlines, -1) == 0xC3))
            ]
            + 1
        ] = True
    is_split[offsets] = True
    boundaries = np.flatnonzero(is_split)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class WordCache:
    """Memoize a vectorized function of words, calling it only on cache misses.

    Once the cached words reach `_MEMO_BYTES`, new words are computed per call and not cached.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array]) -> None:
        self._compute = compute
        self._words = pa.array([], pa.binary())
        self._results = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        # Build the hash table from the input words and probe it with the cache to keep it small.
        indices = pc.index_in(self._words, value_set=encoded.dictionary)
        result_indices = np.full(len(encoded.dictionary), -1)
        result_indices[indices.drop_null().to_numpy()] = np.flatnonzero(
            indices.is_valid()
        )
        misses = np.flatnonzero(result_indices < 0)
        result_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = encoded.dictionary.take(misses)
        results = pa.concat_arrays([self._results, self._compute(new_words)])
        if self._words.nbytes + new_words.nbytes <= _MEMO_BYTES:
            self._words, self._results = (
                pa.concat_arrays([self._words, new_words]),
                results,
            )
        return results.take(result_indices[encoded.indices.to_numpy()])
