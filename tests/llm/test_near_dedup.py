"""Tests for DartMinHash signatures and near-duplicate clustering."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, prose, words_of
from tillbook.llm.common.ragged import lengths_to_offsets
from tillbook.llm.dedup import near
from tillbook.llm.dedup.darts import compute_dart_signatures
from tillbook.llm.dedup.near import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)


def brute_force_clusters(rows):
    def count_shingles(text):
        words = words_of(text)
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )

    shingles, labels = [count_shingles(text) for _, text in rows], list(
        range(len(rows))
    )
    for i, j in combinations(range(len(rows)), 2):
        overlap = (shingles[i] & shingles[j]).total()
        if 5 * overlap >= 4 * (shingles[i].total() + shingles[j].total() - overlap):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    clusters = [
        [doc_id for (doc_id, _), other in zip(rows, labels) if other == label]
        for label in labels
    ]
    return [
        (doc_id, min(set(member_ids) - {None}, default=None), len(member_ids))
        for (doc_id, _), member_ids in zip(rows, clusters)
    ]


def mutate_text(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def tangled_rows():
    """Build clusters with similarities near the threshold, so that they need transitive matches."""
    rng = random.Random(7)
    base = prose(rng, 100)
    passage = prose(rng, 60)
    chain = [prose(rng, 100)]
    for _ in range(50):
        chain.append(mutate_text(rng, rng.choice(chain[-3:]), 2))
    texts = [
        *chain,
        *(mutate_text(rng, base, rng.randint(1, 3)) for _ in range(80)),
        *(f"{passage} {prose(rng, rng.randint(3, 25))}" for _ in range(80)),
        *(prose(rng, 40) for _ in range(30)),
        *[prose(rng, 30)] * 20,
        *("la " * count for count in (20, 24, 60)),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("scale, count", [(1, 300), (0.01, 40), (500, 6)])
def test_signatures_estimate_weighted_jaccard_similarity(scale, count):
    weights = np.random.default_rng(count).exponential(scale, (2, count))
    elements = np.tile(np.arange(count, dtype=np.uint64), 2)
    left, right = compute_dart_signatures(
        elements, weights.ravel(), lengths_to_offsets([count, count]), 4096
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(left == right) == pytest.approx(similarity, abs=0.03)


def test_signatures_are_fully_populated_and_independent_of_batch():
    elements = np.arange(300, dtype=np.uint64)
    weights = np.ones(300)
    signatures = compute_dart_signatures(
        elements, weights, lengths_to_offsets([0] + [3] * 100), 64
    )
    assert not signatures[0].any() and signatures[1:].all()
    for i, signature in enumerate(signatures[1:]):
        set_elements = elements[3 * i : 3 * i + 3][::-1]
        assert (
            compute_dart_signatures(
                set_elements, weights[:3], lengths_to_offsets([3]), 64
            )[0]
            == signature
        ).all()


def test_clusters_match_brute_force(spark, tangled_rows):
    clusters_df = find_near_duplicate_clusters(make_documents_df(spark, tangled_rows))
    assert_rows_equal(clusters_df, brute_force_clusters(tangled_rows))


def test_clusters_match_brute_force_with_small_tiles_and_shuffle_joins(
    spark, tangled_rows, no_broadcasts
):
    # A few short bands produce large LSH buckets, where comparing against the bucket's hub misses
    # most matches and the tiled pairwise comparison has to find them.
    config = SimilarityConfig(bands=8, band_size=1, block_nodes=12)
    clusters_df = find_near_duplicate_clusters(
        make_documents_df(spark, tangled_rows), config
    )
    assert_rows_equal(clusters_df, brute_force_clusters(tangled_rows))


def test_prefiltered_joins_keep_one_row_per_cluster(spark, tangled_rows, only_sieves):
    null_id_text = prose(random.Random(1), 200)
    rows = [
        *tangled_rows,
        *tangled_rows[:9],
        (None, null_id_text),
        (-1, f"{null_id_text} more"),
    ]
    clusters = brute_force_clusters(rows)
    canonical_rows = {
        row
        for row, (doc_id, cluster_id, _) in zip(rows, clusters)
        if doc_id == cluster_id
    }
    assert_rows_equal(
        drop_near_duplicates(make_documents_df(spark, rows)), canonical_rows
    )


def test_large_clusters_and_shared_passages_skip_tiled_comparison(spark, monkeypatch):
    rng = random.Random(8)
    tile_counts = []
    original_tiles = near._tiles
    base, passage = prose(rng, 150), prose(rng, 60)
    texts = [mutate_text(rng, base, 1) for _ in range(3000)]
    texts += [f"{passage} own{n} {prose(rng, 11)}" for n in range(3000)]

    def tiles_spy(*args):
        tile_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(near, "_tiles", tiles_spy)
    clusters_df = find_near_duplicate_clusters(
        make_documents_df(spark, enumerate(texts))
    )
    assert_rows_equal(
        clusters_df.groupBy("class_size").agg(F.count("*")), [(3000, 3000), (1, 3000)]
    )
    assert tile_counts == [0]


def test_clusters_and_deduplicates_edge_case_rows(spark):
    rng = random.Random(9)
    long_text = prose(rng, 60_000)
    numbers = [str(n) for n in range(14)]
    texts = [
        *EDGE_CASE_TEXTS,
        " one\n",
        "One",
        long_text,
        mutate_text(rng, long_text, 500),
    ]
    # One text with ten shingles, and two that share exactly eight and six of them.
    texts += [" ".join(numbers[:count]) for count in (14, 12, 10)]
    rows = [
        *enumerate(texts),
        (3, "one"),
        (None, "one"),
        (None, "nameless"),
        (3, "another"),
    ]
    input_df = corpora.with_conflicting_columns(make_documents_df(spark, rows))
    expected = brute_force_clusters(rows)
    assert_rows_equal(find_near_duplicate_clusters(input_df), expected)

    canonical_rows = {
        row
        for row, (doc_id, cluster_id, _) in zip(rows, expected)
        if doc_id == cluster_id
    }
    assert_rows_equal(
        drop_near_duplicates(input_df),
        [(*row, *corpora.CONFLICTING_COLUMN_NAMES) for row in canonical_rows],
    )


def test_empty_input_returns_no_clusters(spark):
    assert_rows_equal(find_near_duplicate_clusters(make_documents_df(spark, [])), [])
