"""Verify attribution, buyer segments and price periods against hand-computed results."""

from datetime import date

import pytest

from tests import shops
from tests.comparison import assert_rows_equal
from tillbook import Star
from tillbook.operators.customers import (
    buyer_segments,
    linear_attribution_revenue,
    time_to_first_order,
)
from tillbook.operators.prices import price_periods
from tillbook.schema import ITEMS, SESSIONS

DEC = date(2023, 12, 1)
JAN = date(2024, 1, 1)
MAR = date(2024, 3, 1)


# User 30 had a "social" session 50 days before ordering through "search".
@pytest.mark.parametrize(
    "days, search, social", [(50, (3, 150), (0, 0)), (51, (2.5, 125), (0.5, 25))]
)
def test_linear_attribution_splits_order_across_sessions_in_lookback_window(
    sound_tables, days, search, social
):
    tables = sound_tables.orders, sound_tables.sessions, sound_tables.refunds
    assert_rows_equal(
        linear_attribution_revenue(*tables, days),
        [("search", 2, *search), ("social", 1, *social), ("No UTM", 2, 1, 50)],
    )


def test_linear_attribution_rejects_zero_day_lookback(sound_tables):
    with pytest.raises(ValueError, match="at least one day"):
        linear_attribution_revenue(
            sound_tables.orders, sound_tables.sessions, sound_tables.refunds, 0
        )


def test_time_to_first_order_counts_sessions_and_breaks_ties_by_id(spark):
    shop = shops.make_valid_shop()
    tied_sessions_csv = "0,2023-12-31 23:50:00,20,0,mail,,,mobile,\n9,2023-12-31 23:50:00,20,0,ad,,,mobile,\n"
    shop[SESSIONS] += shops.parse_csv_rows(SESSIONS, tied_sessions_csv)
    assert_rows_equal(
        time_to_first_order(Star(shops.make_tables(spark, shop)).fact_sessions),
        [("search", 1, 1, 1, 0), ("mail", 1, 0, 2, 0), ("social", 1, 0, 2, 50)],
    )


def test_buyer_segment_lower_bound_is_inclusive(sound_star):
    # Users 10, 20 and 30 last ordered 71, 69 and 0 days before the shop's last order.
    assert_rows_equal(
        buyer_segments(sound_star.fact_orders, idle_days=(0, 71)),
        [(71, 2, 1, 2, 100, 100), (0, 1, 2, 2, 100, 50)],
    )


def test_price_period_spans_months_without_sales_and_uses_lower_price_on_tie(
    sound_star,
):
    assert_rows_equal(
        price_periods(sound_star.fact_order_items),
        [
            (1, 1, 50, DEC, MAR, 3, 0.75, None, None),
            (2, 1, 25, DEC, DEC, 2, 2, None, None),
            (2, 2, 30, MAR, MAR, 1, 1, 0.2, -0.5),
            (3, 1, 20, DEC, DEC, 1, 1, None, None),
        ],
    )


def test_reverting_to_earlier_price_starts_new_period(spark):
    shop = shops.with_updated_row(shops.make_valid_shop(), ITEMS, 5, price_usd=0)
    periods_df = price_periods(Star(shops.make_tables(spark, shop)).fact_order_items)
    assert_rows_equal(
        periods_df.filter("product_id = 1").select(
            "period", "first_month", "price_change"
        ),
        [(1, DEC, None), (2, JAN, -1), (3, MAR, None)],
    )
