"""Tests for k-nearest-neighbour quality scoring."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_labelled_corpus,
    prose,
    with_conflicting_columns,
)
from tillbook.frames import create_small_df
from tillbook.llm.quality.neighbours import fit_neighbours, score_by_neighbours


def fit_model(spark, examples, **options):
    docs_df = make_documents_df(spark, enumerate(text for text, _ in examples))
    labels = enumerate(quality for _, quality in examples)
    labels = create_small_df(spark, labels, "doc_id long, quality int")
    return fit_neighbours(with_conflicting_columns(docs_df), labels, **options)


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, make_labelled_corpus(500, seed=1), max_examples=400)


def test_classifies_held_out_documents_accurately(spark, model):
    texts, labels = zip(*make_labelled_corpus(300, seed=2))
    scores = dict(
        collect_rows(
            score_by_neighbours(make_documents_df(spark, enumerate(texts)), model)
        )
    )
    assert len(model.examples) == 400
    assert (
        np.mean([(scores[n] >= 0.7) == label for n, label in enumerate(labels)]) >= 0.98
    )


def test_scores_match_brute_force_search(spark):
    rng = random.Random(3)
    model = fit_model(
        spark,
        [(text, rng.randrange(2)) for text, _ in make_labelled_corpus(200, seed=1)],
    )
    texts = [text + prose(rng, 150) for text, _ in make_labelled_corpus(60, seed=3)]
    expected = []
    for text in texts:
        similarities = model.examples.astype(int) @ model.embed(pa.array([text]))[
            0
        ].astype(int)
        neighbour_mask = similarities >= sorted(similarities)[-model.neighbours]
        weights = (similarities[neighbour_mask] / similarities.max()) ** model.sharpness
        expected.append(np.average(model.labels[neighbour_mask], weights=weights))
    assert any(0 < score < 1 for score in expected)
    assert model.scores(pa.array(texts)) == pytest.approx(expected)


def test_score_includes_all_tied_neighbours(spark):
    model = fit_model(
        spark, [("same words", 1)] * 3 + [("same words", 0)], neighbours=1
    )
    assert model.scores(pa.array(["same words"])) == pytest.approx([0.75])


def test_edge_case_scores_depend_only_on_text(spark, model):
    texts = [*EDGE_CASE_TEXTS, prose(random.Random(4), 200_000)]
    unbatched_scores = [
        model.scores(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert unbatched_scores[:2] == [0, 0] and all(
        0 <= score <= 1 for score in unbatched_scores
    )
    df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts * 2])
    )
    assert_rows_equal(
        score_by_neighbours(df, model).select("score"), zip(unbatched_scores * 2)
    )


def test_empty_model_returns_neutral_score_and_handles_empty_input(spark):
    model = fit_model(spark, [])
    assert_rows_equal(
        score_by_neighbours(make_documents_df(spark, [(1, "a")]), model), [(1, 0.5)]
    )
    assert_rows_equal(score_by_neighbours(make_documents_df(spark, []), model), [])
