"""Document quality filtering with two fixed rules and boosted trees over text statistics.

The trees are fitted on a bounded sample of labelled documents. Statistics and scores are then
computed for every document in one pass without a shuffle.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tillbook.llm.common.examples import collect_labelled_examples
from tillbook.llm.common.tasks import Columns, with_arrow_columns
from tillbook.llm.quality.boosting import Forest, fit_forest
from tillbook.llm.quality.statistics import STATISTICS, text_statistics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Ratio features as (numerator, denominator, monotonic constraint). With a constraint of -1, a
# higher value never increases the score.
FEATURES = (
    ("n_symbols", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_exclamations", "n_words", -1),
    ("n_distinct_words", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_full_stops", "n_words", 0),
    ("n_capitals", "word_chars", 0),
    ("n_digits", "word_chars", 0),
    ("n_words", "n_lines", 0),
    ("n_words", None, 0),
)


def _features(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    ratios = [
        counts[num] / np.maximum(counts.get(denom, 1), 1) for num, denom, _ in FEATURES
    ]
    return np.column_stack(ratios)


def _fails_base_rules(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _statistics_matrix(texts: pa.Array) -> np.ndarray:
    counts = text_statistics(texts)
    return np.column_stack([counts[name] for name in STATISTICS])


def fit_quality_trees(
    documents: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> Forest:
    """Fit boosted trees on at most ``max_examples`` documents with ``(doc_id, quality)`` labels.

    Documents that fail the base rules are excluded from training, since they are rejected whatever
    their score. With no training examples, the trees accept every document.
    """
    matrix, quality = collect_labelled_examples(
        documents, labels, _statistics_matrix, max_examples
    )
    counts = dict(zip(STATISTICS, matrix.T))
    passes_rules = ~_fails_base_rules(counts)
    constraints = [constraint for _, _, constraint in FEATURES]
    return fit_forest(
        _features(counts)[passes_rules], quality[passes_rules], constraints
    )


def _evaluate_texts(texts: pa.Array, model: Forest, min_score: float) -> Columns:
    counts = text_statistics(texts)
    failed = _fails_base_rules(counts)
    score = model.probabilities(_features(counts))
    return [
        *(counts[name] for name in STATISTICS),
        failed,
        score,
        ~failed & (score >= min_score),
    ]


def evaluate_quality(
    documents: DataFrame, model: Forest, min_score: float = 0.5
) -> DataFrame:
    """Replace ``text`` with its statistics, ``base_failed``, the model's ``score`` and ``kept``.

    A text fails the base rules if it has fewer than ten words (including null or empty text) or if
    over 20% of its words are in repeated windows. Other texts are kept if they score at least
    ``min_score``. The result depends only on the full text, so duplicate rows get the same result.
    """
    added_schema = "".join(f"{name} long, " for name in STATISTICS)
    added_schema += "base_failed boolean, score double, kept boolean"
    return with_arrow_columns(
        documents,
        ["text"],
        lambda texts: _evaluate_texts(texts, model, min_score),
        added_schema,
        drop=["text"],
    )


def keep_good_documents(
    documents: DataFrame, model: Forest, min_score: float = 0.5
) -> DataFrame:
    """Return the input rows that pass :func:`evaluate_quality`, unchanged."""
    nested_df = documents.select(struct("*").alias("row"))
    evaluated_df = with_arrow_columns(
        nested_df,
        ["row.text"],
        lambda texts: _evaluate_texts(texts, model, min_score)[-1:],
        "kept boolean",
    )
    return evaluated_df.filter("kept").select("row.*")
