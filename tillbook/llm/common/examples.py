"""Bounded sampling of labelled documents for classifier training."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tillbook.llm.common.lookups import prepare_lookup_table
from tillbook.llm.common.ragged import to_binary_array, unpack_binary_array
from tillbook.llm.common.tasks import with_arrow_columns
from tillbook.sources.scratch import materialize

_SAMPLE_HASH_BUCKETS = 2**52


def _sample_labelled_documents(
    documents_df: DataFrame, labels_df: DataFrame, max_rows: int
) -> DataFrame:
    """Return the ``max_rows`` labelled documents with the lowest ``doc_id`` hashes."""
    labelled_df = materialize(
        labels_df.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(documents_df.select("doc_id"), "doc_id", "left_semi")
    )
    sample_key = (
        pmod(xxhash64("doc_id"), lit(_SAMPLE_HASH_BUCKETS)) / _SAMPLE_HASH_BUCKETS
    )
    # Prefilter to bound the input to the sort, oversampling generously so that enough rows remain.
    is_candidate = sample_key < (2 * max_rows + 100) / max(labelled_df.count(), 1)
    return (
        labelled_df.filter(is_candidate).orderBy(sample_key, "doc_id").limit(max_rows)
    )


def collect_labelled_examples(
    documents_df: DataFrame,
    labels_df: DataFrame,
    extract_features: Callable[[pa.Array], np.ndarray],
    max_rows: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the feature matrix and labels of at most ``max_rows`` documents, sorted by id.

    ``extract_features`` runs on the executors and maps texts to feature vectors. ``labels_df`` has
    columns ``doc_id`` and ``quality``. Labels other than 0 or 1, or with no matching document, are
    ignored. If a document has several labels, the lowest is used. Documents are deduplicated by id.
    """
    empty_features = extract_features(pa.array([""]))

    def extract_packed_features(texts: pa.Array) -> list[pa.Array]:
        return [
            to_binary_array(
                extract_features(texts).ravel(),
                np.arange(len(texts) + 1) * empty_features.size,
            )
        ]

    sample_df = prepare_lookup_table(
        _sample_labelled_documents(documents_df, labels_df, max_rows)
    )
    texts_df = documents_df.select("doc_id", "text").join(sample_df, "doc_id")
    examples = (
        with_arrow_columns(
            texts_df,
            ["text"],
            extract_packed_features,
            "features binary",
            drop=["text"],
        )
        .groupBy("doc_id", "quality")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    data, _ = unpack_binary_array(examples["features"].combine_chunks())
    return (
        data.view(empty_features.dtype).reshape(-1, empty_features.size),
        examples["quality"].to_numpy(),
    )
