"""Represent texts as bags of word shingles and compare small blocks by exact Jaccard similarity."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillbook.llm.common.ragged import (
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    run_offsets,
)
from tillbook.llm.common.words import (
    GOLDEN_RATIO_64,
    Words,
    mix64,
    hash_strings,
    hash_windows,
)

_TOKENS_PER_MATMUL = 1024


@dataclass(frozen=True)
class Bags:
    """The hashes and occurrence counts of each text's distinct shingles."""

    shingles: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Bags":
        """Shingle each text. One with fewer than ``width`` words, or none, yields one shingle."""
        words = Words.of(texts)
        word_offsets = lengths_to_offsets(np.maximum(words.counts, width))
        padded_hashes = np.zeros(word_offsets[-1], np.uint64)
        padded_hashes[concat_ranges(word_offsets[:-1], words.counts)] = hash_strings(
            words.strings
        )
        sizes = np.diff(word_offsets) - width + 1
        shingles = mix64(
            hash_windows(padded_hashes, width)[concat_ranges(word_offsets[:-1], sizes)]
        )

        shingle_offsets = lengths_to_offsets(sizes)
        for start, end in zip(shingle_offsets, shingle_offsets[1:]):
            shingles[start:end].sort()
        runs = run_offsets(shingles + row_indices(sizes).view(np.uint64))
        return cls(
            shingles[runs[:-1]], np.diff(runs), np.searchsorted(runs, shingle_offsets)
        )

    @property
    def token_offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.counts)[self.offsets]

    @property
    def tokens(self) -> np.ndarray:
        """A distinct hash for each occurrence of a shingle within a text.

        The Jaccard similarity of these sets equals the weighted Jaccard similarity of the bags.
        """
        occurrence = concat_ranges(0, self.counts).view(np.uint64)
        return (
            np.repeat(self.shingles, self.counts) + occurrence * GOLDEN_RATIO_64
        ).view(np.int64)


def _pairwise_overlaps(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the intersection size for every pair of different token sets."""
    order = np.argsort(tokens)
    doc_freqs = np.diff(run_offsets(tokens[order]))
    set_indices = row_indices(sizes)[order][np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = lengths_to_offsets(doc_freqs)
    overlaps = np.zeros((len(sizes), len(sizes)))
    for start in range(0, len(doc_freqs), _TOKENS_PER_MATMUL):
        chunk_freqs = doc_freqs[start : start + _TOKENS_PER_MATMUL]
        incidence = np.zeros((len(sizes), len(chunk_freqs)), np.float32)
        incidence[
            set_indices[offsets[start] : offsets[start + len(chunk_freqs)]],
            row_indices(chunk_freqs),
        ] = 1
        overlaps += incidence @ incidence.T
    return overlaps


def find_component_roots(
    tokens: np.ndarray, offsets: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the lowest index in each token set's connected component of the similarity graph."""
    sizes = np.diff(offsets)
    overlaps = _pairwise_overlaps(tokens, sizes)
    is_similar = overlaps / (sizes[:, None] + sizes - overlaps) >= threshold
    roots = np.arange(len(sizes), dtype=np.int32)
    while True:
        min_roots = np.where(is_similar, roots, roots[:, None]).min(axis=1)
        min_roots = np.minimum(min_roots, roots)
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]
