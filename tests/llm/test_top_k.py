"""Tests for exact top-k search over a bit-sliced index."""

from math import inf, nan

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpora import with_conflicting_columns
from tillbook.frames import create_small_df
from tillbook.llm.search.slices import Block
from tillbook.llm.search.top_k import build_index, quantise, search


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "vec_id long, embedding array<float>")
    )


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        scored = [
            (-sum(map(int.__mul__, query, vector)), row_id)
            for row_id, vector in rows
            if row_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize("count", [1, 3, 64, 65, 700])
@pytest.mark.parametrize(
    "low, high", [(0, 1), (-1, 2), (-200, 200), (5, 9), (-(10**9), 10**9)]
)
def test_block_search_matches_brute_force(count, low, high):
    rng = np.random.default_rng(count)
    ids = rng.permutation(count) - 2
    vectors = rng.integers(low, high, (count, 7))
    rows = list(zip(ids.tolist(), vectors.tolist()))
    matches = Block.of(ids, vectors).search(ids[:60], vectors[:60], k=5)
    expected = [
        [query_id, vec_id, score]
        for query_id, _, vec_id, score in brute_force_top_k(rows, rows[:60], 5)
    ]
    assert sorted(matches.T.tolist()) == sorted(expected)


def test_breaks_ties_by_smallest_id_across_index_and_query_blocks(spark, either_join):
    rng = np.random.default_rng(1)
    rows = list(
        zip(rng.permutation(600).tolist(), rng.integers(-2, 3, (600, 4)).tolist())
    )
    vectors_df = quantise(make_embeddings_df(spark, rows), scale=1)
    matches_df = search(
        build_index(vectors_df, 50),
        vectors_df.filter("vec_id < 40"),
        5,
        block_queries=7,
    )
    assert_rows_equal(
        matches_df, brute_force_top_k(rows, [row for row in rows if row[0] < 40], 5)
    )


def test_quantise_floors_components_and_drops_invalid_vectors(spark):
    invalid_vectors = [None, [1, None], [nan], [inf], [-inf], [1e30]]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1]),
        (10, [0.999, -0.001, 0]),
        (11, []),
    ]
    assert_rows_equal(
        quantise(make_embeddings_df(spark, rows)), [(10, [255, -1, 0]), (11, [])]
    )


def test_search_handles_variable_length_empty_and_duplicate_vectors(spark):
    rows = [(1, [2, 3]), (1, [2, 3]), (2, [-4]), (3, []), (4, [1] * 5000)]
    vectors_df = quantise(make_embeddings_df(spark, rows), scale=1)
    assert_rows_equal(
        search(build_index(vectors_df), vectors_df, 5),
        brute_force_top_k(rows, rows[1:], 5),
    )


def test_empty_index_or_query_set_returns_no_matches(spark):
    empty_df = quantise(make_embeddings_df(spark, []))
    single_row_df = quantise(make_embeddings_df(spark, [(1, [1])]))
    assert_rows_equal(search(build_index(empty_df), single_row_df, 5), [])
    assert_rows_equal(search(build_index(single_row_df), empty_df, 5), [])
