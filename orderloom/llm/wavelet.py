"""Wavelet matrix: a token sequence stored as bit planes for access, rank and select queries.

The layout follows "The wavelet matrix" (Information Systems, 2015). Plane 0 holds the most
significant bit of each token's code. Each subsequent plane holds the next bit, after stably
partitioning the tokens by the previous bit, zeros first. Codes are assigned by descending token
frequency, so the depth depends only on the sequence's alphabet and the upper planes compress well.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from orderloom.llm.arrays import TOKEN_ID_DTYPE, lengths_to_offsets

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS


class BitPlane:
    """A bit vector with a cumulative popcount per 512-bit block (12.5% space overhead)."""

    def __init__(self, data: np.ndarray, length: int) -> None:
        self._blocks = data.view("<u8").reshape(-1, _BLOCK_WORDS)
        self._ones = lengths_to_offsets(np.bitwise_count(self._blocks).sum(axis=1))
        self.zeros = length - int(self._ones[-1])

    def bits(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._blocks.ravel()[indices >> 6] >> (indices & 63).astype("<u8") & 1
        ).astype(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set bits before each index."""
        block, offset = np.divmod(indices, _BLOCK_BITS)
        widths = (
            (offset[:, None] - np.arange(0, _BLOCK_BITS, 64)).clip(0, 64).astype("<u8")
        )
        masks = np.where(widths == 64, ~np.uint64(0), (np.uint64(1) << widths % 64) - 1)
        ones = np.bitwise_count(self._blocks[block] & masks).sum(axis=1, dtype=np.int64)
        return self._ones[block] + ones

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the index of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        block_ranks = (
            self._ones if bit else np.arange(len(self._ones)) * _BLOCK_BITS - self._ones
        )
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        block_ids, inverse = np.unique(block, return_inverse=True)
        bits = np.unpackbits(self._blocks[block_ids].view(np.uint8), bitorder="little")
        starts = lengths_to_offsets(
            block_ranks[block_ids + 1] - block_ranks[block_ids]
        )[inverse]
        matches = np.flatnonzero(bits == bit)[starts + ranks - block_ranks[block]]
        return block * _BLOCK_BITS + matches % _BLOCK_BITS

    def descend(self, indices: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map indices to the next plane according to the given bits."""
        ones = self.rank(indices)
        return np.where(bits, self.zeros + ones, indices - ones)


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of `length` tokens, stored as a code-to-token-ID lookup and packed bit planes."""

    length: int
    alphabet: np.ndarray
    planes: np.ndarray

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        counts = np.bincount(tokens)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_code[alphabet] = np.arange(len(alphabet))
        codes = token_to_code[tokens]
        depth = max(len(alphabet) - 1, 1).bit_length()
        planes = np.zeros((depth, _plane_bytes(len(tokens))), np.uint8)
        for plane, shift in zip(planes, reversed(range(depth))):
            bits = codes & (1 << shift) != 0
            packed = np.packbits(bits, bitorder="little")
            plane[: len(packed)] = packed
            if shift:
                codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(len(tokens), alphabet.astype(TOKEN_ID_DTYPE), planes)

    @classmethod
    def from_bytes(cls, length: int, alphabet: bytes, planes: bytes) -> WaveletMatrix:
        rows = np.frombuffer(planes, np.uint8).reshape(-1, _plane_bytes(length))
        return cls(length, np.frombuffer(alphabet, TOKEN_ID_DTYPE), rows)

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation, last plane first."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(self.planes[::-1]):
            bits = np.unpackbits(plane, count=self.length, bitorder="little").view(bool)
            zero_indices = np.flatnonzero(~bits)
            reordered = np.empty_like(codes)
            reordered[zero_indices] = codes[: len(zero_indices)]
            reordered[np.flatnonzero(bits)] = codes[len(zero_indices) :] | (1 << shift)
            codes = reordered
        return self.alphabet[codes]

    def access(self, indices: np.ndarray) -> np.ndarray:
        """Return the token at each index."""
        codes = np.zeros(len(indices), np.int64)
        for plane in self._indexed:
            bits = plane.bits(indices)
            codes = 2 * codes + bits
            indices = plane.descend(indices, bits)
        return self.alphabet[codes]

    def rank(self, token: int, indices: np.ndarray) -> np.ndarray:
        """Count the occurrences of `token` before each index."""
        if token not in self._codes:
            return np.zeros(len(indices), np.int64)
        bounds = self._descend(token, np.concatenate([[0], indices]))
        return bounds[1:] - bounds[0]

    def count(self, token: int) -> int:
        return int(self.rank(token, np.array([self.length]))[0])

    def select(self, token: int, ranks: np.ndarray) -> np.ndarray:
        """Return the index of the k-th occurrence of `token` for each zero-based k in `ranks`."""
        indices = self._descend(token, np.array([0]))[0] + ranks
        for shift, plane in enumerate(reversed(self._indexed)):
            bit = self._codes[token] >> shift & 1
            indices = plane.select(bit, indices - bit * plane.zeros)
        return indices

    def _descend(self, token: int, indices: np.ndarray) -> np.ndarray:
        for plane, shift in zip(self._indexed, reversed(range(len(self.planes)))):
            indices = plane.descend(indices, self._codes[token] >> shift & 1)
        return indices

    @cached_property
    def _indexed(self) -> list[BitPlane]:
        return [BitPlane(plane, self.length) for plane in self.planes]

    @cached_property
    def _codes(self) -> dict[int, int]:
        return {token: code for code, token in enumerate(self.alphabet.tolist())}


def _plane_bytes(length: int) -> int:
    """Return a plane's size in bytes, padded to whole blocks with room for a rank at `length`."""
    return (length // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
