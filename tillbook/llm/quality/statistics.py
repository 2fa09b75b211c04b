"""Exact per-text statistics, vectorised over batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.common.ragged import row_indices, row_sums, run_offsets
from tillbook.llm.common.words import Words, byte_counts, mix64, hash_windows

REPEAT_WINDOW = 5

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
    "n_digits",
    "n_full_stops",
    "n_exclamations",
)

# The ASCII characters counted by each character-level statistic.
_BYTE_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": range(ord("A"), ord("Z") + 1),
    "n_digits": b"0123456789",
    "n_full_stops": b".",
    "n_exclamations": b"!",
}
_WHITESPACE = b" \t\n\v\f\r"
_CONTINUATION_BYTES = range(0x80, 0xC0)
_HASH_BITS = 22


def _assign_string_ids(strings: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    """Assign one id per distinct (text, string) pair, with the text index in the high 32 bits."""
    return text_indices << 32 | strings.dictionary_encode().indices.to_numpy()


def _count_distinct_per_text(string_ids: np.ndarray, n_texts: int) -> np.ndarray:
    sorted_ids = np.sort(string_ids)
    return np.bincount(
        sorted_ids[run_offsets(sorted_ids)[:-1]] >> 32, minlength=n_texts
    )


def _find_candidate_windows(word_ids: np.ndarray) -> np.ndarray:
    """Return the starts of windows that lie within one text and whose hashes suggest a repeat."""
    hashes = hash_windows(mix64(word_ids), REPEAT_WINDOW)
    sorted_hashes = np.sort(hashes)
    is_candidate = np.zeros(2**_HASH_BITS, bool)
    is_candidate[
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]] >> (64 - _HASH_BITS)
    ] = True
    starts = np.flatnonzero(is_candidate[hashes >> (64 - _HASH_BITS)])
    return starts[word_ids[starts] >> 32 == word_ids[REPEAT_WINDOW - 1 :][starts] >> 32]


def _repeated_window_mask(word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that repeats within the same text.

    Hashing rules out most windows. The remaining candidates are compared one word position at a
    time, so full windows are never materialised, even for a text made up entirely of repeats.
    """
    starts = _find_candidate_windows(word_ids)
    group_ids = word_ids[starts] >> 32
    for offset in range(REPEAT_WINDOW):
        group_ids <<= 32
        group_ids |= word_ids[offset:][starts] & 0xFFFFFFFF
        group_ids = (
            pa.array(group_ids).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
    starts = starts[(np.bincount(group_ids) > 1)[group_ids]]
    covered = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        covered[offset:][starts] = True
    return covered


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the counts in ``STATISTICS`` for each text. All are 0 for a null or empty text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the words
    in five-word windows that occur more than once, including the first occurrence.
    """
    words = Words.of(texts)
    word_ids = _assign_string_ids(words.strings, row_indices(words.counts))

    all_lines = pc.split_pattern(texts.fill_null(""), "\n")
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(all_lines.flatten())).to_numpy() > 0
    )
    line_text_indices = row_indices(all_lines.value_lengths().to_numpy())[has_word]
    line_ids = _assign_string_ids(
        all_lines.flatten().filter(has_word), line_text_indices
    )
    n_lines = np.bincount(line_text_indices, minlength=len(texts))

    byte_histogram = byte_counts(texts)
    return {
        "n_words": words.counts,
        "word_chars": np.delete(
            byte_histogram, [*_WHITESPACE, *_CONTINUATION_BYTES], 1
        ).sum(axis=1),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - _count_distinct_per_text(line_ids, len(texts)),
        "n_distinct_words": _count_distinct_per_text(word_ids, len(texts)),
        "n_repeat_words": row_sums(_repeated_window_mask(word_ids), words.offsets),
        **{
            name: byte_histogram[:, list(chars)].sum(axis=1)
            for name, chars in _BYTE_CLASSES.items()
        },
    }
