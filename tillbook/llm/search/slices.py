"""Arithmetic on a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

A slice is a bitmap with one bit of one attribute for every row, so each machine word covers 64 rows
at once. Scores are also accumulated as slices, and only the top-k rows' scores are decoded.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

_WORD = np.dtype("<u8")
# Target bitmap size, in machine words, for each batch of queries.
_WORDS_PER_STEP = 512


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack flags into bitmaps along the last axis, zero-padded to a word boundary."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    padding = [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % _WORD.itemsize)]
    return np.ascontiguousarray(np.pad(packed, padding)).view(_WORD)


def _unpack_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=-1, keepdims=True, dtype=np.int64)


def _carry_save_add(stack: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of equal significance in place, returning the sum slice and stacks of carries.

    Full adders reduce three bitmaps to a sum and a carry, vectorised over thirds of the stack.
    """
    carries = []
    while third := len(stack) // 3:
        a = stack[:third]
        b = stack[third : 2 * third]
        c = stack[2 * third : 3 * third]
        a ^= c
        b ^= c
        c ^= a
        a |= b
        c ^= b
        a ^= c
        carries.append(a)
        stack = stack[2 * third :]
    if len(stack) == 2:
        carries.append(stack[:1] & stack[1:])
    return np.bitwise_xor.reduce(stack), carries


def _top_k_mask(
    score_slices: list[np.ndarray], eligible: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of the top ``k`` eligible rows per query, breaking ties by lowest row index."""
    selected = np.zeros_like(eligible)
    candidates = eligible
    for bit_slice in reversed(score_slices):
        tentative = selected | candidates & bit_slice
        within_k = _popcount(tentative) <= k
        selected = np.where(within_k, tentative, selected)
        candidates = candidates & np.where(within_k, ~bit_slice, bit_slice)
    tied = _unpack_bits(candidates)
    return _unpack_bits(selected) | tied & (
        tied.cumsum(axis=1) <= k - _popcount(selected)
    )


@dataclass(frozen=True)
class Block:
    """A block of rows sorted by id. ``slices[bit, attribute]`` encodes values minus ``lowest``."""

    ids: np.ndarray
    lowest: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Block":
        order = np.argsort(ids)
        lowest = vectors.min(axis=0)
        columns = np.ascontiguousarray((vectors[order] - lowest).T)
        bits = range(max(int(columns.max()).bit_length(), 1))
        return cls(
            ids[order],
            lowest,
            np.stack([_pack_bits(columns >> bit & 1) for bit in bits]),
        )

    @classmethod
    def from_bytes(cls, ids: np.ndarray, lowest: np.ndarray, slices: bytes) -> "Block":
        shape = (-1, len(lowest), -(-len(ids) // 64))
        return cls(ids, lowest, np.frombuffer(slices, _WORD).reshape(shape))

    @cached_property
    def _terms(self) -> np.ndarray:
        """The slices, followed by their complements (for negative weights) and a zero attribute."""
        return np.hstack([self.slices, ~self.slices, np.zeros_like(self.slices[:, :1])])

    def _score_slices(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return each query's weighted attribute sum as bit slices, up to a constant offset.

        Slices are ordered least significant first. Uses shift-and-add multiplication: each set bit
        of a weight adds the attribute's slices, shifted by that bit's position.
        """
        n_attributes = len(self.lowest)
        term_indices = np.arange(n_attributes) + n_attributes * (weights < 0)
        terms_by_shift = []
        for shift in range(max(int(np.abs(weights).max()).bit_length(), 1)):
            is_set = np.abs(weights) >> shift & 1
            selected = np.sort(np.where(is_set, term_indices, 2 * n_attributes), axis=1)
            terms_by_shift.append(selected[:, : is_set.sum(axis=1).max()].T)

        score_slices, carries = [], []
        while inputs := carries + [
            self._terms[len(score_slices) - shift][selected]
            for shift, selected in enumerate(terms_by_shift)
            if 0 <= len(score_slices) - shift < len(self.slices)
        ]:
            sum_slice, carries = _carry_save_add(np.concatenate(inputs))
            score_slices.append(sum_slice)
        return score_slices

    def _search(self, query_ids: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
        score_slices = self._score_slices(weights)
        query, row = np.nonzero(
            _top_k_mask(score_slices, _pack_bits(self.ids != query_ids[:, None]), k)
        )
        # The true score fits in 64 bits, so higher slices and intermediate overflows cancel out.
        bits = (
            np.stack(score_slices[:64])[:, query, row // 64] >> (row % 64).astype(_WORD)
            & 1
        )
        raw_scores = (
            (bits << np.arange(len(bits), dtype=_WORD)[:, None])
            .sum(axis=0)
            .view(np.int64)
        )
        all_ones = 2 ** len(self.slices) - 1
        score_offsets = weights @ self.lowest + all_ones * np.minimum(weights, 0).sum(
            axis=1
        )
        return np.stack(
            [query_ids[query], self.ids[row], raw_scores + score_offsets[query]]
        )

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return query ids, row ids and scores of each query's top ``k``, without self-matches."""
        weights = np.zeros((len(queries), len(self.lowest)), np.int64)
        weights[:, : queries.shape[1]] = queries[:, : len(self.lowest)]
        batch_size = max(_WORDS_PER_STEP // self.slices.shape[2], 1)
        batches = [
            slice(start, start + batch_size)
            for start in range(0, len(queries), batch_size)
        ]
        return np.hstack(
            [self._search(query_ids[batch], weights[batch], k) for batch in batches]
        )
