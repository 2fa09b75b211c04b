"""Tokenization of Arrow arrays with the ``tokenizers`` library."""

import os
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillbook.llm.common.ragged import (
    to_binary_array,
    unpack_binary_array,
    lengths_to_offsets,
)
from tillbook.llm.common.word_cache import TOKEN_ID_DTYPE, WordCache
from tillbook.llm.common.words import Words

_CACHE_BYTES = 80 * 2**20
_WORDS_PER_CALL = 200
_PUNCTUATION = b".,;:!?"
# Characters with a lower UTF-8 lead byte never combine with the preceding letter.
_FIRST_COMBINING_BYTE = 0xCC

# A sample text and its pre-tokenized form. Per-word encoding requires both to give the same ids.
_PROBE = " One,\ttwo. \n Six; a: b! c?", "one , two . six ; a : b ! c ?".split()


def _normalise_words(texts: pa.Array) -> Words:
    """Split texts into words and normalise them to reduce the number of distinct words.

    A leading ASCII capital is lowercased, and a trailing punctuation mark after an ASCII letter is
    split into a separate word.
    """
    words = Words.of(texts)
    data, offsets = unpack_binary_array(words.strings)
    data = np.append(data, np.uint8(0))
    starts = offsets[:-1]
    ends = offsets[1:]

    first_byte = data[starts]
    is_capital = (first_byte >= ord("A")) & (first_byte <= ord("Z"))
    data[starts[is_capital & (data[starts + 1] < _FIRST_COMBINING_BYTE)]] += ord(
        "a"
    ) - ord("A")

    penultimate_byte = data[np.maximum(ends - 2, starts)]
    follows_letter = (penultimate_byte >= ord("a")) & (penultimate_byte <= ord("z"))
    should_split = follows_letter & np.isin(data[ends - 1], list(_PUNCTUATION))
    offsets = np.insert(
        offsets, np.flatnonzero(should_split) + 1, ends[should_split] - 1
    )
    return Words(
        to_binary_array(data, offsets),
        words.offsets + lengths_to_offsets(should_split)[words.offsets],
    )


class Encoder:
    """A lazily loaded tokenizer that encodes without special tokens, truncation or padding.

    ``by_word`` encodes each distinct word only once, which is several times faster. It gives the
    same ids if the tokenizer ignores case, drops whitespace and splits punctuation from letters.
    """

    def __init__(self, tokenizer_path: str, by_word: bool):
        self._spec = Path(tokenizer_path).read_text(encoding="utf-8")
        self._by_word = by_word

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task on each core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._spec)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        text_encoding = tokenizer.encode(_PROBE[0], add_special_tokens=False)
        word_encoding = tokenizer.encode(
            _PROBE[1], is_pretokenized=True, add_special_tokens=False
        )
        if self._by_word and text_encoding.ids != word_encoding.ids:
            raise ValueError(
                "A tokenizer that keeps white space or case cannot encode by word"
            )
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(_CACHE_BYTES)

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """A mask, indexed by token id, of the tokens that have the end-of-word suffix."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        word_end_ids = [
            vocabulary[token]
            for token in vocabulary
            if suffix and token.endswith(suffix)
        ]
        return np.isin(np.arange(max(vocabulary.values()) + 1), word_end_ids)

    def _encode_apart(self, words: Sequence[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(words))
        return to_binary_array(
            np.array(encoding.ids, TOKEN_ID_DTYPE), lengths_to_offsets(counts)
        )

    def _encode_joined(self, words: Sequence[str]) -> pa.Array:
        """Encode alphabetic words as a single text to avoid the cost of offset tracking.

        Each word yields at least one end-of-word token, so if the counts match, those tokens mark
        the word boundaries. Otherwise, fall back to pre-tokenized encoding.
        """
        (encoding,) = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
        offsets = np.flatnonzero(np.append(True, self._ends_word[ids]))
        if len(offsets) - 1 != len(words):
            return self._encode_apart(words)
        return to_binary_array(ids, offsets)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = words.cast(pa.string())
        is_joinable = np.asarray(pc.utf8_is_alpha(words)) & self._ends_word.any()
        words = np.asarray(words)
        encoded = [
            *map(self._encode_apart, batched(words[~is_joinable], _WORDS_PER_CALL)),
            *map(self._encode_joined, batched(words[is_joinable], _WORDS_PER_CALL)),
        ]
        inverse_order = np.argsort(np.argsort(is_joinable, kind="stable"))
        data, offsets = unpack_binary_array(
            pa.concat_arrays(encoded).take(inverse_order)
        )
        return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        if self._by_word:
            return self._cache.encode(_normalise_words(texts), self._encode_words)
        text_list = texts.fill_null("").to_pylist()
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch(
                text_list, add_special_tokens=False
            )
        ]
        return np.fromiter(chain(*ids), TOKEN_ID_DTYPE), lengths_to_offsets(
            [len(tokens) for tokens in ids]
        )
