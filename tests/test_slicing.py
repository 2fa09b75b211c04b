"""Tests for how dimension filters and groupings propagate to each fact table."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_rows_equal, collect_rows
from tillbook import evaluate, slice_star
from tillbook.operators.slicing import monthly_measures, user_measures
from tillbook.operators.star import FACTS

ORDERS, ITEMS, REFUNDS, SESSIONS, PAGEVIEWS = (
    range(1, last + 1) for last in (4, 7, 4, 5, 5)
)

# Filters, followed by the expected order, item, refund and session IDs.
SLICES = {
    "date": ({"date": "year_month = '2024-01'"}, [3], [5], [1, 2], [3, 4]),
    "product": (
        {"product": "product_name = 'Beta'"},
        ORDERS,
        [2, 3, 4, 7],
        [4],
        SESSIONS,
    ),
    "user": (
        {"user": "year(first_observed_session_at) = 2024"},
        [4],
        [6, 7],
        [4],
        [4, 5],
    ),
    "marketing": (
        {"marketing": "traffic_source = 'No UTM' AND device_type = 'mobile'"},
        *(ORDERS, ITEMS, REFUNDS, [2]),
    ),
    "all four": (
        {
            "date": "calendar_year = 2024",
            "product": "product_id = 1",
            "user": "user_id <> 20",
            "marketing": "visitor_type = 'Repeat'",
        },
        *([4], [6], [1, 2], [3, 5]),
    ),
}


@pytest.mark.parametrize("name", SLICES)
def test_filters_apply_only_to_related_facts(sound_star, name):
    filters, *expected_ids = SLICES[name]
    sliced = slice_star(sound_star, **filters)
    for fact, ids in zip(FACTS, [*expected_ids, PAGEVIEWS], strict=True):
        assert sliced[fact].columns == sound_star[fact].columns
        assert sorted(row[0] for row in collect_rows(sliced[fact])) == list(ids)


def test_unrelated_fact_repeats_grand_total_in_each_group(sound_star):
    columns = ["total_orders", "total_sessions", "product_gross_revenue_usd"]
    assert_rows_equal(
        evaluate(sound_star, ["product_name"]).select("product_name", *columns),
        [("Alpha", 4, 5, 150), ("Beta", 4, 5, 105)],
    )


def test_facts_are_grouped_by_related_attributes(sound_star):
    group_cols = ["calendar_year", "utm_source"]
    assert_rows_equal(
        evaluate(sound_star, group_cols).select(
            *group_cols, "total_sessions", "gross_revenue_usd"
        ),
        [
            (2023, "search", 1, 125),
            (2023, None, 1, 125),
            (2024, "search", 1, 130),
            (2024, "social", 1, 130),
            (2024, None, 1, 130),
        ],
    )
    group_cols = ["product_name", "item_type"]
    amount_cols = ["product_gross_revenue_usd", "refunds_by_refund_date_usd"]
    assert_rows_equal(
        evaluate(sound_star, group_cols).select(*group_cols, *amount_cols),
        [
            ("Alpha", "Primary", 150, 25),
            ("Beta", "Primary", 25, 30),
            ("Beta", "Add-on", 80, 30),
        ],
    )


def test_user_measures_match_slice_grouped_by_user(sound_star):
    condition = col("user_id") > 10
    expected = collect_rows(
        evaluate(slice_star(sound_star, user=condition), ["user_id"])
    )
    assert len(expected) == 2
    assert_rows_equal(user_measures(sound_star, condition), expected)


def test_empty_month_has_zero_counts_and_null_sums(sound_star):
    monthly_df = monthly_measures(sound_star, date(2030, 1, 31), date(2030, 1, 31))
    assert collect_rows(monthly_df) == [
        ("2030-01", 0, None, None, None, 0, 0, None, None, None, None)
    ]


@pytest.mark.parametrize("by", [["colour"], ["product_name", "device_type"]])
def test_rejects_grouping_unsupported_by_any_fact(sound_star, by):
    with pytest.raises(ValueError, match=by[0]):
        evaluate(sound_star, by)
