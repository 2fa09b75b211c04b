"""Pre-tokenization for byte-level BPE. Merges never cross word boundaries.

A word is a special token, an English contraction, a run of letters, digits or other visible
characters (one class per run) with an optional leading space, or the remainder of a whitespace run.
"""

import re
import sys
from collections.abc import Collection
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tillbook.llm.common.ragged import (
    to_binary_array,
    unpack_binary_array,
    concat_ranges,
)
from tillbook.llm.common.words import Words

# Contraction suffixes that can follow an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# One sample character per class: whitespace, letter, digit, other.
_CHAR_CLASS_SAMPLES = "\na1!"
_WHITESPACE_CLASS = 0
_SURROGATES = range(0xD800, 0xE000)


@cache
def character_classes() -> np.ndarray:
    """Return the character class of every code point according to the ``tokenizers`` library.

    Python uses a different Unicode version and would split recently added scripts differently.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def classify(code_point: int) -> int:
        return [
            len(pre_tokenize(sample + chr(code_point)))
            for sample in _CHAR_CLASS_SAMPLES
        ].index(1)

    class_table = np.zeros(sys.maxunicode + 1, np.uint8)
    for block_start in range(0, len(class_table), len(_SURROGATES)):
        if block_start not in _SURROGATES:
            block = "".join(
                map(chr, range(block_start, block_start + len(_SURROGATES)))
            )
            for _, (start, end) in pre_tokenize(block):
                class_table[block_start + start : block_start + end] = classify(
                    block_start + end - 1
                )
    class_table[ord(" ")] = _WHITESPACE_CLASS
    return class_table


def _find_special_token_spans(
    text: bytes, text_offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the start and end byte offsets of special tokens, preferring the longest match."""
    present_tokens = sorted(
        (token for token in special_tokens if token in text), key=len, reverse=True
    )
    if not present_tokens:
        return np.zeros((2, 0), np.int64)
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    matches = (
        m
        for span in zip(text_offsets, text_offsets[1:])
        for m in pattern.finditer(text, *span)
    )
    return np.array([match.span() for match in matches], np.int64).reshape(-1, 2).T


def split_words(
    texts: pa.Array, class_table: np.ndarray, special_tokens: Collection[bytes]
) -> Words:
    """Split valid UTF-8 texts into words, preserving every input byte."""
    data, text_offsets = unpack_binary_array(texts)
    raw_bytes = data.tobytes()
    code_points = np.frombuffer(raw_bytes.decode().encode("utf-32-le"), "<u4")
    char_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
    special_start, special_end = np.searchsorted(
        char_offsets, _find_special_token_spans(raw_bytes, text_offsets, special_tokens)
    )

    # Splitting rules never cross a hard boundary: the start or end of a text or special token.
    is_boundary = np.zeros(len(char_offsets), bool)
    is_boundary[np.searchsorted(char_offsets, text_offsets)] = is_boundary[
        special_start
    ] = is_boundary[special_end] = True

    char_classes = class_table[code_points]
    is_whitespace = char_classes == _WHITESPACE_CLASS
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_word_start[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + step]]
            matches = matches[code_points[matches + step] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    is_word_start[concat_ranges(special_start + 1, special_end - special_start - 1)] = (
        False
    )

    word_offsets = char_offsets[is_word_start]
    return Words(
        to_binary_array(data, word_offsets), np.searchsorted(word_offsets, text_offsets)
    )
