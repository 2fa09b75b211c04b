"""Vectorized word splitting and hashing.

A word is a run of characters other than ASCII whitespace (space, and tab through carriage return).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from tillbook.llm.common.ragged import (
    to_binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def word_count(text: Column) -> Column:
    """Count words using built-in Spark functions. Returns 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64, which is bijective and well distributed."""
    hashes = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a platform-independent 64-bit hash of each string, in 8-byte chunks."""
    data, offsets = unpack_binary_array(strings)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    chunk_counts = (np.diff(offsets) + 7) >> 3
    starts = np.repeat(offsets[:-1], chunk_counts) + (
        concat_ranges(0, chunk_counts) << 3
    )
    remaining = np.repeat(offsets[1:], chunk_counts) - starts
    values = uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return row_sums(
        mix64(values ^ remaining.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(chunk_counts),
    )


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` consecutive hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + num_windows]
    return combined


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened in order, with per-text offsets."""

    strings: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_offsets = unpack_binary_array(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        strings = to_binary_array(data[in_word], lengths_to_offsets(ends - starts))
        return cls(strings, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def byte_counts(texts: pa.Array) -> np.ndarray:
    """Return a histogram of the 256 byte values for each text."""
    data, offsets = unpack_binary_array(texts)
    counts = np.zeros((len(texts), 256), np.int64)
    for row, start, end in zip(counts, offsets, offsets[1:]):
        row += np.bincount(data[start:end], minlength=256)
    return counts
