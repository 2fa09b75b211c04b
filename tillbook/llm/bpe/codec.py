"""Encoding and decoding between text and token ID columns.

Results match the ``tokenizers`` library when special tokens are neither added nor skipped.
No shuffle is needed: each task encodes its own rows, and each worker caches encoded words.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col, make_valid_utf8
from pyspark.sql.types import BinaryType

from tillbook.llm.bpe.splitting import character_classes, split_words
from tillbook.llm.bpe.trie import TrieEncoder
from tillbook.llm.bpe.vocabulary import Vocabulary
from tillbook.llm.common.ragged import (
    to_binary_array,
    unpack_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    unpack_list_array,
)
from tillbook.llm.common.tasks import MAX_BATCH_BYTES, Columns, with_arrow_columns
from tillbook.llm.common.word_cache import TOKEN_ID_DTYPE, WordCache

_CACHE_BYTES = 15 * 2**20


class TokenCodec:
    """BPE encoder and decoder for Arrow arrays. Lookup tables are built lazily on first use."""

    def __init__(self, tokenizer_path: str):
        self._vocabulary = Vocabulary.read(tokenizer_path)
        self._classes = character_classes()

    @cached_property
    def _trie_encoder(self) -> TrieEncoder:
        return TrieEncoder(self._vocabulary)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(_CACHE_BYTES)

    @cached_property
    def _spellings(self) -> pa.Array:
        """Token bytes indexed by ID, with a trailing empty entry for unknown IDs."""
        vocabulary = self._vocabulary
        bytes_by_id = dict(zip(vocabulary.ids, vocabulary.spellings))
        bytes_by_id |= {
            token_id: token for token, token_id in vocabulary.special_ids.items()
        }
        return pa.array(
            [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 2)],
            pa.large_binary(),
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = self._trie_encoder.encode(words)
        counts = np.diff(offsets)
        for token, token_id in self._vocabulary.special_ids.items():
            if (index := pc.index(words, token).as_py()) >= 0:
                ids[offsets[index]], counts[index] = token_id, 1
        return ids[concat_ranges(offsets[:-1], counts)], lengths_to_offsets(counts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token IDs and per-text offsets."""
        words = split_words(texts, self._classes, self._vocabulary.special_ids)
        return self._cache.encode(words, self._encode_words)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        clamped_ids = np.minimum(ids.astype(np.uint64), len(self._spellings) - 1)
        data, token_offsets = unpack_binary_array(self._spellings.take(clamped_ids))
        texts = to_binary_array(data, token_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )


def _broadcast_codec(df: DataFrame, tokenizer_path: str) -> Broadcast:
    """Broadcast a codec for reuse across tasks. Its size is determined by the vocabulary."""
    return df.sparkSession.sparkContext.broadcast(TokenCodec(tokenizer_path))


def encode(
    documents_df: DataFrame,
    tokenizer_path: str,
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row, replacing ``text`` with ``n_tokens`` and ``token_ids``.

    IDs are an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers.
    ``with_decoded`` also decodes them into ``decoded`` in the same pass. Null or empty text yields
    no IDs, special token strings map to their IDs, and invalid UTF-8 is replaced with U+FFFD. Time
    and memory are linear in text length, even for a single long word.
    """
    codec = _broadcast_codec(documents_df, tokenizer_path)

    def encode_batch(texts: pa.Array) -> Columns:
        ids, offsets = codec.value.encode(texts)
        encoded = (
            to_binary_array(ids, offsets)
            if packed
            else to_list_array(ids.view("<i4"), offsets)
        )
        decoded = [codec.value.decode(ids, offsets)] if with_decoded else []
        return [np.diff(offsets), encoded, *decoded]

    output_schema = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    output_schema += ", decoded string" if with_decoded else ""
    text = make_valid_utf8("text")
    return with_arrow_columns(
        documents_df,
        [text],
        encode_batch,
        output_schema,
        drop=["text"],
        max_bytes=MAX_BATCH_BYTES // 2,
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace array or packed ``token_ids`` from :func:`encode` with the decoded ``text``.

    Null input yields an empty string, null and unknown IDs are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    codec = _broadcast_codec(encoded_df, tokenizer_path)
    packed = encoded_df.select("token_ids").schema[0].dataType == BinaryType()

    def decode_batch(batch: pa.Array) -> Columns:
        if not packed:
            return [codec.value.decode(*unpack_list_array(batch))]
        data, offsets = unpack_binary_array(batch)
        return [
            codec.value.decode(
                data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
            )
        ]

    ids = col("token_ids") if packed else array_compact("token_ids")
    return with_arrow_columns(
        encoded_df, [ids], decode_batch, "text string", drop=["token_ids"]
    )
