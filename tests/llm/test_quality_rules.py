"""Tests for document statistics, gradient-boosted trees and quality filtering."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows_equal
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, words_of
from tillbook.frames import create_small_df
from tillbook.llm.quality.boosting import fit_forest
from tillbook.llm.quality.rules import (
    fit_quality_trees,
    evaluate_quality,
    keep_good_documents,
)
from tillbook.llm.quality.statistics import text_statistics

LABELS_SCHEMA = "doc_id long, quality int"
BASE_STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
TEXT_FRAGMENTS = st.sampled_from(["a ", "a ", "a\n", "b ", "é|", "\n", " \r\n", "\xa0"])


def counted_by_hand(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeat_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


@pytest.fixture(scope="module")
def trees(spark):
    texts, quality_labels = zip(*corpora.make_labelled_corpus(400, seed=1))
    labels_df = create_small_df(spark, enumerate(quality_labels), LABELS_SCHEMA)
    docs_df = corpora.with_conflicting_columns(
        make_documents_df(spark, enumerate(texts))
    )
    return fit_quality_trees(docs_df, labels_df)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.none() | st.lists(TEXT_FRAGMENTS, max_size=40).map("".join), min_size=1)
)
def test_statistics_match_reference_implementation(texts):
    counts = text_statistics(pa.array(texts, pa.string()))
    assert list(zip(*[counts[name] for name in BASE_STATISTICS])) == list(
        map(counted_by_hand, texts)
    )


def test_memory_per_word_is_bounded_for_repetitive_text():
    num_words = 2_000_000
    texts = pa.array(["a b " * (num_words // 2)])
    tracemalloc.start()
    counts = text_statistics(texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert counts["n_repeat_words"].tolist() == [num_words]
    assert peak_bytes < 64 * num_words


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    labels = (np.sin(9 * features).sum(axis=1) > 0).astype(int)
    forest = fit_forest(features, labels, directions=[1, -1, 0], depth=4)

    def compute_slopes(feature_index):
        sweeps = np.repeat(rng.random((50, 1, 3)), 100, axis=1)
        sweeps[:, :, feature_index] = np.linspace(-0.1, 1.1, 100)
        return np.diff(forest.probabilities(sweeps.reshape(-1, 3)).reshape(50, 100))

    assert compute_slopes(0).min() >= -1e-12 and compute_slopes(0).max() > 0
    assert compute_slopes(1).max() <= 1e-12 and compute_slopes(1).min() < 0
    assert compute_slopes(2).min() < 0 < compute_slopes(2).max()


def test_vectorised_scoring_matches_tree_traversal():
    rng = np.random.default_rng(1)
    features = rng.random((500, 2))
    labels = (features[:, 0] > features[:, 1]).astype(int)
    forest = fit_forest(features, labels, [0, 0])

    def get_leaf_value(row, node):
        while forest.left[node] != node:
            goes_left = row[forest.feature[node]] <= forest.threshold[node]
            node = forest.left[node] if goes_left else forest.right[node]
        return forest.value[node]

    margins = [
        forest.bias + sum(get_leaf_value(row, root) for root in forest.roots)
        for row in features
    ]
    assert forest.probabilities(features) == pytest.approx(
        1 / (1 + np.exp(-np.array(margins)))
    )
    assert np.mean((np.array(margins) > 0) == labels) > 0.97


def test_filter_drops_unseen_low_quality_rows_and_preserves_clean_rows(spark, trees):
    test_corpus = corpora.make_labelled_corpus(300, seed=2)
    test_corpus.append((corpora.prose(random.Random(3), 80) + " 5% & more", 1))
    rows = [
        (doc_id or None, text, label)
        for doc_id, (text, label) in enumerate(test_corpus)
    ] * 2
    docs_df = corpora.with_conflicting_columns(
        make_documents_df(spark, [row[:2] for row in rows])
    )
    filtered_df = keep_good_documents(docs_df, trees)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df,
        [
            (doc_id, text, *corpora.CONFLICTING_COLUMN_NAMES)
            for doc_id, text, label in rows
            if label
        ],
    )


def test_falls_back_to_base_rules_without_labels(spark):
    def make_unique_words(count):
        return " ".join(map(str, range(count)))

    repeated_ngram = " a b c d e" * 2
    expected_kept = {text: False for text in EDGE_CASE_TEXTS} | {
        make_unique_words(9): False,
        make_unique_words(10): True,
        make_unique_words(40) + repeated_ngram: True,
        make_unique_words(39) + repeated_ngram: False,
        make_unique_words(400_000): True,
    }
    docs_df = corpora.with_conflicting_columns(
        make_documents_df(spark, enumerate(expected_kept))
    )
    result_df = evaluate_quality(
        docs_df, fit_quality_trees(docs_df, create_small_df(spark, [], LABELS_SCHEMA))
    )
    assert_rows_equal(
        result_df.select(*BASE_STATISTICS, "base_failed", "kept"),
        [
            (*counted_by_hand(text), not is_kept, is_kept)
            for text, is_kept in expected_kept.items()
        ],
    )


def test_empty_input_returns_no_rows(spark, trees):
    assert_rows_equal(evaluate_quality(make_documents_df(spark, []), trees), [])
