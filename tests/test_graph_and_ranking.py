"""Verify connected components and global ranking on synthetic inputs with known results."""

import random
from decimal import Decimal
from itertools import pairwise

from tests.comparison import assert_rows_equal
from tillbook.frames import create_small_df
from tillbook.operators import graph
from tillbook.operators.graph import connected_components
from tillbook.operators.ranking import with_rank


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = range(1000, 1300)
    leaves = range(1, 200)
    cycle = [-(2**63), -1, 2**63 - 1]
    edges = [
        *pairwise(chain),
        *((leaf, 500) for leaf in leaves),
        *pairwise([*cycle, cycle[0]]),
    ]
    components = [list(chain), [*leaves, 500], cycle]
    assert_rows_equal(
        connected_components(create_small_df(spark, edges, "a long, b long")),
        [(node, min(nodes), len(nodes)) for nodes in components for node in nodes],
    )


def test_rank_across_buckets_with_ties_and_negative_amounts(spark):
    rng = random.Random(3)
    boundary_values = [
        "-1000.00",
        "-0.01",
        "0.00",
        "999.99",
        "1000.00",
        "1000.01",
        "123456789012.34",
    ]
    amounts = [Decimal(value) for value in boundary_values * 2]
    amounts += [Decimal(rng.randrange(-300, 900)) * Decimal("7.77") for _ in range(300)]
    ranked_df = with_rank(
        create_small_df(spark, zip(amounts), "usd decimal(38,2)"), "usd", "rank"
    )
    assert_rows_equal(
        ranked_df,
        [(amount, 1 + sum(other > amount for other in amounts)) for amount in amounts],
    )


def test_star_graph_converges_in_one_iteration(spark, monkeypatch):
    calls, original_leaders = [], graph._leaders
    monkeypatch.setattr(
        graph, "_leaders", lambda *args: calls.append(1) or original_leaders(*args)
    )
    edges_df = spark.range(1, 5000).selectExpr("id AS a", "5000L AS b")
    assert_rows_equal(
        connected_components(edges_df).select("component", "size").distinct(),
        [(1, 5000)],
    )
    assert len(calls) == 1
