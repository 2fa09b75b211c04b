"""Cache token ids by word so that a worker encodes each distinct word once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.common.ragged import to_binary_array, unpack_binary_array
from tillbook.llm.common.words import Words, hash_strings

# Maps distinct, non-empty words to a flat array of token ids and per-word offsets.
WordEncoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

TOKEN_ID_DTYPE = np.dtype("<u4")

# An entry takes about 45 bytes, so the load factor stays low and there are few collisions.
_BYTES_PER_SLOT = 16


class _ByteStringBuffer:
    """Append-only list of byte strings backed by two flat buffers. Entry 0 is the empty string."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._offsets = bytearray(16)

    def __len__(self) -> int:
        return len(self._offsets) // 8 - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._offsets)

    def extend(self, strings: pa.Array) -> None:
        data, offsets = unpack_binary_array(strings)
        self._offsets += (offsets[1:] + len(self._data)).tobytes()
        self._data += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(
            indices
        )


class WordCache:
    """Token id cache for encoding texts word by word. Cleared once it exceeds ``max_bytes``.

    Lookups are verified by comparing bytes, so hash collisions cannot affect the results.
    """

    def __init__(self, max_bytes: int):
        self._max_bytes = max_bytes
        self._slot_bits = max((max_bytes // _BYTES_PER_SLOT).bit_length(), 16)
        self._clear()

    def _clear(self) -> None:
        self._entry_at = np.zeros(2**self._slot_bits, np.int32)
        self._words, self._ids = _ByteStringBuffer(), _ByteStringBuffer()

    def _entries(
        self, distinct_words: pa.Array, encode_words: WordEncoder
    ) -> np.ndarray:
        slots = (hash_strings(distinct_words) >> (64 - self._slot_bits)).view(np.int64)
        entries = self._entry_at[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), distinct_words))
        if len(misses):
            entries[misses] = self._entry_at[slots[misses]] = len(
                self._words
            ) + np.arange(len(misses))
            uncached_words = distinct_words.take(misses)
            token_ids, offsets = encode_words(uncached_words)
            self._ids.extend(to_binary_array(token_ids.astype(TOKEN_ID_DTYPE), offsets))
            self._words.extend(uncached_words)
        return entries

    def encode(
        self, words: Words, encode_words: WordEncoder
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, with per-text offsets."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._clear()
        dict_array = words.strings.dictionary_encode()
        entries = self._entries(dict_array.dictionary, encode_words)[
            dict_array.indices.to_numpy()
        ]
        data, offsets = unpack_binary_array(self._ids.take(entries))
        return (
            data.view(TOKEN_ID_DTYPE),
            offsets[words.offsets] // TOKEN_ID_DTYPE.itemsize,
        )
