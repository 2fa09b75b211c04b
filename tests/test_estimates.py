"""Verify that approximate counts and quantiles are within tolerance of the exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from tests.comparison import collect_rows, fetch_sql_rows
from tillbook import Store
from tillbook.operators.sketches import active_users_between
from tillbook.queries import estimates


@pytest.fixture(params=["large", "odd", "empty"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_dir")


def assert_close(estimated_rows, exact_rows):
    """Assert that estimates are within tolerance, given rows of (key, exact count, *estimates)."""
    pairs = []
    for estimated_row, exact_row in zip(
        sorted(estimated_rows), sorted(exact_rows), strict=True
    ):
        assert estimated_row[:2] == exact_row[:2]
        pairs += zip(estimated_row[2:], exact_row[2:], strict=True)
    assert all(
        abs(estimate - exact) <= max(0.15 * exact, 3) for estimate, exact in pairs
    )
    assert all(estimate == 0 for estimate, exact in pairs if exact == 0)
    num_within_tolerance = sum(
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
    )
    assert num_within_tolerance >= 0.99 * len(pairs)


def test_approx_page_reach(spark, folder):
    exact_rows = fetch_sql_rows(estimates.EXACT_PAGE_REACH_SQL, folder)
    assert_close(collect_rows(estimates.approx_page_reach(spark, folder)), exact_rows)


def test_approx_active_users(spark, folder):
    exact_rows = fetch_sql_rows(estimates.EXACT_ACTIVE_USERS_SQL, folder)
    assert_close(collect_rows(estimates.approx_active_users(spark, folder)), exact_rows)


def test_stored_daily_sketches_support_arbitrary_date_ranges(
    spark, sound_dir, tmp_path
):
    estimates.approx_active_users(spark, sound_dir, str(tmp_path))
    sketches_df = Store(spark, str(tmp_path)).read("daily_users")
    assert collect_rows(
        active_users_between(sketches_df, date(2023, 12, 30), date(2024, 1, 5))
    ) == [(3, 2)]
    assert collect_rows(
        active_users_between(sketches_df, date(2024, 2, 1), date(2024, 2, 29))
    ) == [(0, 0)]


def test_approx_order_value_quantiles(spark, folder):
    prices_by_group = {
        row[:2]: row[2]
        for row in fetch_sql_rows(estimates.SORTED_ORDER_VALUES_SQL, folder)
    }
    result = collect_rows(estimates.approx_order_value_quantiles(spark, folder))
    assert sorted(row[:2] for row in result) == sorted(prices_by_group)
    for year, device, order_count, *quantiles in result:
        prices = prices_by_group[year, device]
        assert order_count == len(prices)
        assert quantiles == sorted(quantiles)
        for probability, price in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(prices, price) + 1, bisect_right(prices, price) + 1
            )
            assert (
                min(abs(rank - probability * order_count) for rank in ranks)
                <= 0.005 * order_count + 1
            )
