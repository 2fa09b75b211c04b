"""Verify block-wise session path operators against a sequential scan of each full session."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import pairwise

import pytest

from tests import shops
from tests.comparison import assert_rows_equal
from tillbook.frames import create_small_df
from tillbook.operators.journeys import (
    furthest_steps,
    page_transitions,
    purchase_probability,
)
from tillbook.schema import PAGEVIEWS

ID_LAYOUTS = {
    "consecutive": range(2**31 - 700, 2**31 + 800),
    "scattered": range(-(2**63), 2**63 - 1, 2**64 // 1500),
    "one outlier": [*range(-750, 750), 2**62],
}


@pytest.fixture(params=ID_LAYOUTS)
def views(request):
    """Return skewed pageview rows, with about a third of them in session 1."""
    rng = random.Random(5)
    session_ids = [1] * 100 + list(range(2, 202))
    return [
        (pageview_id, datetime(2024, 1, 1), rng.choice(session_ids), rng.choice("abcx"))
        for pageview_id in ID_LAYOUTS[request.param]
    ]


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr("tillbook.joins.MAX_BROADCAST_BYTES", 0)


def build_session_paths(pageviews):
    paths_by_session = defaultdict(list)
    for _, _, session_id, url in sorted(pageviews):
        paths_by_session[session_id].append(url)
    return paths_by_session


def test_furthest_steps(spark, views, either_join):
    funnel_steps = ["a", "b", "b", "c", "a"]

    def count_completed_steps(path):
        completed = 0
        for url in path:
            completed += funnel_steps[completed : completed + 1] == [url]
        return completed

    expected = [
        (session_id, count_completed_steps(path))
        for session_id, path in build_session_paths(views).items()
    ]
    assert_rows_equal(
        furthest_steps(shops.make_df(spark, PAGEVIEWS, views), funnel_steps), expected
    )


def test_page_transitions(spark, sound_tables, views):
    transition_counts = Counter()
    purchase_counts = Counter()
    for session_id, path in build_session_paths(views).items():
        if session_id <= 5:
            transition_counts.update(pairwise([*path, None]))
            purchase_counts[path[-1], None] += session_id in (1, 2, 5)
    pageviews_df = shops.make_df(spark, PAGEVIEWS, views)
    assert_rows_equal(
        page_transitions(pageviews_df, sound_tables.sessions, sound_tables.orders),
        [
            (*transition, count, purchase_counts[transition])
            for transition, count in transition_counts.items()
        ],
    )


def test_horizon_includes_purchase_transition(spark, either_join):
    chain_transitions = [(f"{n}", f"{n - 1}", 1, 0) for n in range(2, 9)] + [
        ("1", None, 4, 1)
    ]
    loop_transitions = [("loop", "loop", 1, 0), ("loop", None, 1, 1)]
    schema = "pageview_url string, next_url string, moves long, purchases long"
    probability_df = purchase_probability(
        create_small_df(spark, chain_transitions + loop_transitions, schema), horizon=7
    )
    expected = [(f"{n}", 0.25) for n in range(1, 8)] + [("8", 0), ("loop", 1 - 0.5**7)]
    assert_rows_equal(probability_df.drop("moves"), expected)
