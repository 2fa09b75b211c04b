"""Verify business metric definitions against hand-computed results for a small dataset."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests import shops
from tests.comparison import assert_rows_equal, collect_rows
from tillbook import Star
from tillbook.operators import customers, products, refunds, sales, traffic
from tillbook.plans.analyses import standard_analyses
from tillbook.schema import ITEMS, ORDERS, PRODUCTS, REFUNDS

# Rows are listed in each analysis's output order.
EXPECTED_ANALYSIS_ROWS = {
    "sales_kpis": [(4, 3, 7, 255, 55, 200, 63.75, 98)],
    "monthly_sales_growth": [
        (date(2023, 12, 1), 2, 125, None, None),
        (date(2024, 1, 1), 1, 50, 125, -60),
        (date(2024, 3, 1), 1, 80, 50, 60),
    ],
    "product_performance": [
        ("Alpha", 3, 3, 150, 125, 65, 200 / 3),
        ("Beta", 4, 3, 105, 75, 33, 25),
    ],
    "traffic_conversion": [
        ("search", "brand", "desktop", 2, 2, 3, 100, 102.5),
        (None, None, "desktop", 1, 0, 0, 0, 0),
        (None, None, "mobile", 1, 1, 1, 100, 50),
        ("social", "pilot", "mobile", 1, 0, 0, 0, 0),
    ],
    "landing_page_performance": [
        ("/home", "desktop", 2, 50, 50),
        ("/lander", "mobile", 1, 100, 100),
    ],
    "repeat_vs_new": [(False, 3, 2, 200 / 3), (True, 2, 1, 50)],
    "cross_sell_pairs": [("Alpha", "Beta", 2)],
    "refunds_by_month": [
        ("2024-01", 2, 1, 25),
        ("2024-02", 1, 1, 0),
        ("2024-04", 1, 1, 30),
    ],
    "top_pages": [("/cart", 2, 1), ("/home", 2, 2), ("/lander", 1, 1)],
    "top_users": [(10, 2, 100), (20, 1, 50), (30, 1, 50)],
}


@pytest.fixture(scope="module")
def analyses(sound_tables, sound_star):
    return standard_analyses(sound_tables, sound_star)


@pytest.mark.parametrize("name", EXPECTED_ANALYSIS_ROWS)
def test_standard_analysis(analyses, name):
    assert_rows_equal(
        analyses[name], EXPECTED_ANALYSIS_ROWS[name], ordered=name != "repeat_vs_new"
    )


def test_session_fact_picks_landing_page_by_id_and_avoids_join_fanout(sound_star):
    columns = [
        "landing_page",
        "pageview_count",
        "is_bounce",
        "order_count",
        "gross_revenue_usd",
    ]
    assert_rows_equal(
        sound_star.fact_sessions.select("website_session_id", *columns),
        [
            (1, "/home", 3, 0, 2, 125),
            (2, "/lander", 1, 1, 1, 50),
            (3, "/home", 1, 1, 0, 0),
            (4, None, 0, 0, 0, 0),
            (5, None, 0, 0, 1, 80),
        ],
    )


def test_item_fact_uses_order_date_and_counts_zero_amount_refunds(sound_star):
    refunded_df = sound_star.fact_order_items.filter("is_refunded = 1")
    columns = [
        "order_item_id",
        "order_date",
        "refund_event_count",
        "margin_after_refunds_usd",
    ]
    assert_rows_equal(
        refunded_df.select(*columns),
        [
            (1, date(2023, 12, 30), 2, 5),
            (5, date(2024, 1, 1), 1, 30),
            (7, date(2024, 3, 10), 1, -12),
        ],
    )


def test_date_dimension_is_contiguous_through_last_refund(sound_star):
    date_range_df = sound_star.dim_date.agg(
        F.min("calendar_date"), F.max("calendar_date"), count("*")
    )
    assert collect_rows(date_range_df) == [(date(2023, 12, 30), date(2024, 4, 2), 95)]


def test_conversion_rate_counts_sessions_and_bounce_rate_excludes_sessions_without_pageviews(
    sound_star,
):
    star = sound_star
    summary_df = sales.kpi_summary(
        star.fact_orders, star.fact_order_items, star.fact_sessions, star.fact_refunds
    )
    assert_rows_equal(
        summary_df.select("conversion_rate", "bounce_rate"), [(3 / 5, 2 / 3)]
    )


def test_top_users_breaks_ties_at_limit_by_id(sound_star):
    assert [
        row[0] for row in collect_rows(customers.top_users(sound_star.fact_orders, 2))
    ] == [10, 20]


def test_yearly_growth_is_null_when_prior_year_is_missing_or_zero(spark):
    orders_csv = """\
1,2020-05-01 10:00:00,1,10,1,1,0.00,0.00
2,2021-05-01 10:00:00,1,10,1,1,30.00,0.00
3,2023-05-01 10:00:00,1,10,1,1,10.00,0.00
4,2024-05-01 10:00:00,1,10,1,1,15.00,0.00
5,2024-05-02 10:00:00,1,10,1,1,15.00,0.00
"""
    shop = shops.make_valid_shop() | {ORDERS: shops.parse_csv_rows(ORDERS, orders_csv)}
    star = Star(shops.make_tables(spark, shop))
    growth_df = sales.yearly_sales_growth(star.fact_orders)
    assert_rows_equal(
        growth_df.select(
            "order_year", "revenue_growth", "order_growth", "order_value_growth"
        ),
        [
            (2020, None, None, None),
            (2021, None, 0, None),
            (2023, None, None, None),
            (2024, 2, 1, 0.5),
        ],
    )
    peak_sales_df = sales.peak_months(star.fact_orders, star.fact_refunds).filter(
        "peak_kind = 'sales'"
    )
    assert collect_rows(peak_sales_df) == [("sales", date(2021, 5, 1), 30, 1)]


@pytest.mark.parametrize(
    ("other_items", "is_spike"), [(14, True), (13, False), (0, False)]
)
def test_refund_rate_of_exactly_twice_baseline_is_a_spike(spark, other_items, is_spike):
    shop = shops.make_valid_shop()
    item, refund = shop[ITEMS][0], shop[REFUNDS][0]
    december_items = [(key, item[1], 1, *item[3:]) for key in range(7)]
    march_items = [(100 + key, item[1], 4, *item[3:]) for key in range(other_items)]
    refunded_item_ids = [row[0] for row in december_items[:3] + march_items[:3]]
    shop[ITEMS] = december_items + march_items
    shop[REFUNDS] = [(key, refund[1], key, *refund[3:]) for key in refunded_item_ids]
    star = Star(shops.make_tables(spark, shop))
    spike_row = ("Alpha", date(2023, 12, 1), 7, 3, 3 / 7, 3 / 14)
    assert_rows_equal(
        refunds.refund_spikes(star.fact_order_items, star.dim_product),
        [spike_row] * is_spike,
    )


def test_product_names_are_compared_exactly(spark):
    shop = shops.with_updated_row(
        shops.make_valid_shop(), PRODUCTS, 3, product_name="Beta "
    )
    star = Star(shops.make_tables(spark, shop))
    product_mix_df = products.product_mix(star.fact_order_items, star.dim_product)
    expected = [("Alpha", 150, 1), ("Beta", 85, 2), ("Beta ", 20, 3)]
    assert_rows_equal(
        product_mix_df.select("product_name", "revenue_usd", "revenue_rank"), expected
    )


def test_trends_accept_channel_and_grain_arguments(sound_star):
    trend_df = traffic.channel_device_trend(
        sound_star.fact_sessions, "search", "brand", "year"
    )
    assert trend_df.columns[0] == "year_start"
    assert_rows_equal(
        trend_df,
        [
            (date(2023, 1, 1), "desktop", 1, 1, 1),
            (date(2024, 1, 1), "desktop", 1, 1, 1),
        ],
    )
    assert_rows_equal(
        refunds.product_refund_trend(
            sound_star.fact_refunds, sound_star.dim_product, "quarter"
        ),
        [("Alpha", date(2024, 1, 1), 3, 25), ("Beta", date(2024, 4, 1), 1, 30)],
    )
    with pytest.raises(ValueError, match="Unknown grain"):
        traffic.traffic_trend(sound_star.fact_sessions, ["fortnight"])
