"""Tests for mixing sources to target weights."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_rows_equal, get_query_plan, collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    words_of,
)
from tillbook.frames import create_small_df
from tillbook.llm.mixing import mix_sources, plan_mix, compute_source_targets

SCHEMA = "doc_id long, source string, text string"
MIX_OPTIONS = {"weights": (3, 1, 2), "scale": 1.5, "max_repeats": 2}


def reference_source_targets(sizes):
    """Allocate the word budget by weight, redistributing excess until no source exceeds its cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: MIX_OPTIONS["weights"][i % 3] for i, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        allocations = {
            s: remaining_budget * weights[s] / uncapped_weight
            for s in sizes
            if s not in capped
        }
        newly_capped = {
            s: 2 * sizes[s] for s in allocations if allocations[s] > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    sources = rng.choices(["b", "B", "😀", "￿", None, "a"], [9, 4, 4, 2, 1, 1], k=1500)
    return [
        (n, source, "w " * int(rng.paretovariate(1.5) * 9))
        for n, source in enumerate(sources)
    ]


@pytest.mark.parametrize("seed", range(4))
def test_source_targets_match_iterative_reference(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([0, 5, 70, 900]) for s in [None, "😀", "￿", *"abcXYZ"]}
    targets_df = compute_source_targets(
        create_small_df(spark, sizes.items(), "source string, size long"), **MIX_OPTIONS
    )
    assert_rows_equal(
        targets_df.select("source", "target"), reference_source_targets(sizes).items()
    )


def test_deviation_from_source_target_is_less_than_longest_document(spark, corpus):
    by_source = defaultdict(list)
    for row in plan_mix(
        create_small_df(spark, corpus, SCHEMA), **MIX_OPTIONS
    ).collect():
        by_source[row.source].append(row)
    targets = reference_source_targets(
        {s: sum(row.size for row in rows) for s, rows in by_source.items()}
    )
    assert sum(map(len, by_source.values())) == len(corpus)
    for source, rows in by_source.items():
        sampling_rate = targets[source] / rows[0].source_size
        assert all(
            abs(row.copies - sampling_rate) < 1 and row.copies <= 2 for row in rows
        )
        assert abs(sum(row.copies for row in rows) - sampling_rate * len(rows)) < 1
        sampled_size = sum(row.size * row.copies for row in rows)
        assert abs(sampled_size - targets[source]) < max(row.size for row in rows)


def test_sampling_depends_on_seed_but_not_partitioning(
    spark, corpus, configure, request
):
    df = create_small_df(spark, corpus, SCHEMA)
    baseline_rows = collect_rows(plan_mix(df, **MIX_OPTIONS))
    assert set(collect_rows(plan_mix(df, **MIX_OPTIONS, seed=1))) != set(baseline_rows)
    request.getfixturevalue("no_broadcasts")
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_rows_equal(plan_mix(df.repartition(5), **MIX_OPTIONS), baseline_rows)


def test_plan_mix_computes_sizes_for_edge_case_rows(spark):
    rows = [(n, "a", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "a", "x y"),
        (50, "a", "x"),
        (50, "a", "x y"),
        (51, "wordless", None),
    ]
    plan_df = plan_mix(create_small_df(spark, rows, SCHEMA), {"a": 1, "wordless": 1})
    expected = [(n, len(words_of(text)), 1) for n, text in enumerate(EDGE_CASE_TEXTS)]
    expected += [(None, 2, 1), (50, 3, 1), (51, 0, 0)]
    assert_rows_equal(plan_df.select("doc_id", "size", "copies"), expected)


def test_mix_upsamples_whole_rows_and_drops_unweighted_sources(spark, either_join):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, None, "x y z w"),
        (3, "other", "x " * 8),
    ]
    docs_df = with_conflicting_columns(create_small_df(spark, rows, SCHEMA))
    mixed_df = mix_sources(docs_df, {"a": 1, None: 1})
    assert mixed_df.columns == docs_df.columns
    assert Counter(collect_rows(mixed_df)) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in rows[:3] * 2
    )


def test_mix_uses_no_python_udfs(spark, corpus):
    mixed_df = mix_sources(
        create_small_df(spark, corpus, SCHEMA).where(col("doc_id") < 9), **MIX_OPTIONS
    )
    assert not any(
        name in get_query_plan(mixed_df) for name in ("Python", "Pandas", "Arrow")
    )


def test_mix_handles_empty_input(spark):
    assert_rows_equal(
        mix_sources(create_small_df(spark, [], SCHEMA), **MIX_OPTIONS), []
    )
