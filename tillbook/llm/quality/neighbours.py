"""k-nearest-neighbour document quality scoring using latent semantic analysis.

Each text is represented as a bag of terms: hashed words, word shapes, unigram and bigram repeat
gaps, and bytes. The latent space comes from a truncated SVD of the labelled examples' TF-IDF
matrix. The examples are broadcast, and each document is compared with all of them.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.common.examples import collect_labelled_examples
from tillbook.llm.common.ragged import unpack_binary_array, row_indices
from tillbook.llm.common.tasks import with_arrow_columns
from tillbook.llm.common.words import Words, byte_counts, hash_strings, hash_windows

_WORD_TERMS = 512
_GAP_TERMS = 16
_LENGTH_BUCKETS = 6
# Byte classes for word shape features. All other ASCII bytes are symbols (class 0).
_BYTE_CLASSES = (
    range(ord("a"), ord("z") + 1),
    range(ord("A"), ord("Z") + 1),
    b"0123456789",
    b".,;:?'\"()-",
    range(0x80, 0x100),
)
_BYTE_TO_CLASS = np.zeros(256, np.int64)
for _number, _members in enumerate(_BYTE_CLASSES, 1):
    _BYTE_TO_CLASS[list(_members)] = _number

# Unit vectors are scaled to this norm and rounded. Their dot products stay below 2 ** 24 and are
# exact in float32, so scores do not depend on block size or summation order.
_QUANTIZATION_SCALE = 4000
_DOT_PRODUCTS_PER_BLOCK = 2**21


def _log2_buckets(values: np.ndarray, n_buckets: int) -> np.ndarray:
    """Bucket values on a log2 scale (0 -> 0, 1 -> 1, 2-3 -> 2, ...), capped at the last bucket."""
    return np.minimum(np.frexp(values)[1], n_buckets - 1)


def _word_shapes(words: pa.Array) -> np.ndarray:
    """Encode each word's first byte class, last byte class and length bucket as one integer."""
    data, offsets = unpack_binary_array(words)
    first_class = _BYTE_TO_CLASS[data[offsets[:-1]]]
    last_class = _BYTE_TO_CLASS[data[offsets[1:] - 1]]
    length_bucket = _log2_buckets(np.diff(offsets) - 1, _LENGTH_BUCKETS)
    return (
        first_class * (len(_BYTE_CLASSES) + 1) + last_class
    ) * _LENGTH_BUCKETS + length_bucket


def _repeat_gap_buckets(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return the log2-bucketed gap to each hash's previous occurrence in its text, or 0 if none."""
    sorted_keys = np.sort(hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64))
    positions = (sorted_keys & 0xFFFFFFFF).view(np.int64)
    repeats = np.flatnonzero((sorted_keys[1:] ^ sorted_keys[:-1]) >> 32 == 0)
    previous = positions[repeats]
    current = positions[repeats + 1]
    gaps = np.zeros(len(hashes), np.int64)
    gaps[current] = (current - previous) * (
        text_indices[current] == text_indices[previous]
    )
    return _log2_buckets(gaps, _GAP_TERMS)


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return one row per text: the square root of each term's relative frequency in its group."""
    words = Words.of(texts)
    text_indices = row_indices(words.counts)
    hashes = hash_strings(words.strings)
    is_bigram = text_indices[1:] == text_indices[:-1]
    bigram_rows = text_indices[1:][is_bigram]

    def count_terms(terms: np.ndarray, rows: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(rows * width + terms, minlength=len(texts) * width).reshape(
            -1, width
        )

    term_groups = [
        count_terms((hashes % _WORD_TERMS).view(np.int64), text_indices, _WORD_TERMS),
        count_terms(
            _word_shapes(words.strings),
            text_indices,
            (len(_BYTE_CLASSES) + 1) ** 2 * _LENGTH_BUCKETS,
        ),
        count_terms(
            _repeat_gap_buckets(hashes, text_indices), text_indices, _GAP_TERMS
        ),
        count_terms(
            _repeat_gap_buckets(hash_windows(hashes, 2)[is_bigram], bigram_rows),
            bigram_rows,
            _GAP_TERMS,
        ),
        byte_counts(texts),
    ]
    frequencies = [
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        for counts in term_groups
    ]
    return np.sqrt(np.hstack(frequencies)).astype(np.float16)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _embed(weights: np.ndarray, projection: np.ndarray) -> np.ndarray:
    return np.rint(_QUANTIZATION_SCALE * _normalize_rows(weights @ projection)).astype(
        np.float32
    )


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN model holding the latent space projection and the labelled example embeddings."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _embed(term_weights(texts), self.projection)

    def scores(self, texts: pa.Array) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        n_blocks = -(-len(texts) * len(self.labels) // _DOT_PRODUCTS_PER_BLOCK)
        return np.concatenate(
            [*map(self._vote, np.array_split(self.embed(texts), n_blocks))]
        )

    def _vote(self, vectors: np.ndarray) -> np.ndarray:
        similarities = vectors @ self.examples.T
        kth_index = max(len(self.labels) - self.neighbours, 0)
        threshold = np.maximum(
            np.partition(similarities, kth_index, axis=1)[:, [kth_index]], 1
        )
        rows, neighbour_indices = np.divmod(
            np.flatnonzero(similarities >= threshold), len(self.labels)
        )
        weights = (
            similarities[rows, neighbour_indices].astype(float) / _QUANTIZATION_SCALE**2
        ) ** self.sharpness
        total_weight = np.bincount(rows, weights, len(vectors))
        positive_weight = np.bincount(
            rows, weights * self.labels[neighbour_indices], len(vectors)
        )
        return np.divide(
            positive_weight,
            total_weight,
            out=np.zeros(len(vectors)),
            where=total_weight > 0,
        )


def fit_neighbours(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 16_000,
    dimensions: int = 48,
    neighbours: int = 15,
    sharpness: float = 8.0,
) -> NeighbourModel:
    """Fit a k-NN model on at most ``max_examples`` documents with ``(doc_id, quality)`` labels.

    ``max_examples`` and ``dimensions`` bound the size of the broadcast model (4 MB by default).
    Each neighbour's vote is weighted by its cosine similarity to the power of ``sharpness``.
    """
    weights, quality = collect_labelled_examples(
        documents, labels, term_weights, max_examples
    )
    idf = 1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
    blocks = np.array_split(weights, len(weights) // 1024 + 1)
    gram = sum(
        rows.T @ rows for rows in (_normalize_rows(block * idf) for block in blocks)
    )
    _, eigenvectors = np.linalg.eigh(gram)
    projection = (
        idf[:, None] * eigenvectors[:, ::-1][:, : min(dimensions, len(weights))]
    )
    examples = np.concatenate([_embed(block, projection) for block in blocks])
    return NeighbourModel(projection, examples, quality, neighbours, sharpness)


def score_by_neighbours(documents: DataFrame, model: NeighbourModel) -> DataFrame:
    """Replace ``text`` with ``score``, the weighted fraction of its nearest neighbours labelled 1.

    All examples tied with the k-th neighbour are included. A text with no similar examples, such as
    a null or empty one, scores 0. If the model has no examples, every text scores 0.5. The score
    depends only on the full text, so duplicate rows get the same score.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return with_arrow_columns(
        documents,
        ["text"],
        lambda texts: [broadcast_model.value.scores(texts)],
        "score double",
        ["text"],
    )
