"""Verify query rows and column types against results computed by hand from the valid shop dataset."""

from datetime import date, datetime
from math import sqrt

import pytest

from tests import shops
from tests.comparison import assert_rows_equal
from tillbook.queries.catalog import all_queries
from tillbook.schema import ITEMS, ORDERS, PAGEVIEWS, PRODUCTS, REFUNDS, SESSIONS

DEC, JAN, FEB, MAR, APR = (
    date(2023, 12, 1),
    *(date(2024, month, 1) for month in range(1, 5)),
)
MONTHLY = "grain = 'month'"
YEARLY = "grain = 'year'"
EVERY = "true"

TYPE_CODES = {
    "s": "string",
    "i": "int",
    "n": "bigint",
    "$": "decimal(38,2)",
    "r": "double",
    "d": "date",
    "t": "timestamp_ntz",
    "b": "boolean",
}

# Query name -> (column type codes, row filter, expected rows after filtering).
VALID_SHOP_CASES = {
    "table_row_counts": (
        "snt$",
        "table_name IN ('products', 'order_items', 'order_item_refunds')",
        [
            (PRODUCTS.name, 4, datetime(2023, 6, 1, 8), None),
            (ITEMS.name, 7, datetime(2024, 3, 11, 8), 255),
            (REFUNDS.name, 4, datetime(2024, 4, 2, 12), 55),
        ],
    ),
    "activity_gaps": (
        "sdir",
        "table_name != 'website_sessions'",
        [
            (PAGEVIEWS.name, JAN, 4, 4 * 4 / 2),
            (PAGEVIEWS.name, date(2024, 1, 6), 65, 65 * 5 / 7),
            (ORDERS.name, date(2023, 12, 31), 1, 2),
            (ORDERS.name, date(2024, 1, 2), 68, 68),
        ],
    ),
    "calendar_measures": (
        "sdn$$rnnrr$$",
        MONTHLY,
        [
            ("month", DEC, 2, 125, 100, 62.5, 2, 2, 1, 0.5, 125, None),
            ("month", JAN, 1, 50, 50, 50, 2, 0, 0, 1, 50, 25),
            ("month", FEB, 0, None, None, None, 0, 0, None, None, None, 0),
            ("month", MAR, 1, 80, 50, 80, 1, 1, 1, None, 80, None),
            ("month", APR, 0, None, None, None, 0, 0, None, None, None, 30),
        ],
    ),
    "measures_by_product_and_month": (
        "nssn$$rnnrr$$",
        "year_month = '2024-01' AND product_id IN (1, 4)",
        [
            (1, "Alpha", "2024-01", 1, 50, 50, 50, 2, 0, 0, 1, 50, 25),
            (4, "Gamma", "2024-01", 1, 50, 50, 50, 2, 0, 0, 1, None, None),
        ],
    ),
    "data_coverage": (
        "ssddbb",
        MONTHLY,
        [
            ("orders", "month", date(2023, 12, 30), date(2024, 3, 10), True, True),
            ("refunds", "month", date(2024, 1, 3), date(2024, 4, 2), True, True),
        ],
    ),
    "basket_trend": (
        "sdnnnrr",
        YEARLY,
        [("year", date(2023, 1, 1), 2, 4, 1, 0.5, 2), ("year", JAN, 2, 3, 1, 0.5, 1.5)],
    ),
    "gross_margin_trend": (
        "sd$$r",
        MONTHLY,
        [
            ("month", DEC, 125, 75, 0.6),
            ("month", JAN, 50, 30, 0.6),
            ("month", MAR, 80, 48, 0.6),
        ],
    ),
    "revenue_by_device": (
        "sn$$r",
        EVERY,
        [("desktop", 3, 205, 150, 205 / 3), ("mobile", 1, 50, 50, 50)],
    ),
    "product_kpis": ("n$$rr", EVERY, [(7, 255, 153, 0.6, 3 / 7)]),
    "product_revenue_trend": (
        "sdn$",
        "product_name = 'Beta'",
        [("Beta", DEC, 3, 75), ("Beta", MAR, 1, 30)],
    ),
    "item_type_split": (
        "ssn$r",
        EVERY,
        [
            ("Alpha", "Primary", 3, 150, 1),
            ("Beta", "Primary", 1, 25, 0.25),
            ("Beta", "Add-on", 3, 80, 0.75),
        ],
    ),
    "cross_sell_attach_rates": (
        "nnnrr",
        EVERY,
        [(1, 2, 2, 2 / 3, 4 / 3), (1, 3, 1, 1 / 3, 4 / 3)],
    ),
    "product_refund_rates": (
        "snnr$r",
        EVERY,
        [("Alpha", 3, 2, 2 / 3, 25, 25 / 55), ("Beta", 4, 1, 0.25, 30, 30 / 55)],
    ),
    "refund_rate_by_sale_period": (
        "ssdnnr",
        YEARLY,
        [
            ("Alpha", "year", date(2023, 1, 1), 1, 1, 1),
            ("Alpha", "year", JAN, 2, 1, 0.5),
            ("Beta", "year", date(2023, 1, 1), 3, 0, 0),
            ("Beta", "year", JAN, 1, 1, 1),
        ],
    ),
    "refund_delays": (
        "in$r",
        EVERY,
        [(0, 1, 10, 0.25), (1, 1, 15, 0.5), (3, 1, 30, 0.75), (4, 1, 0, 1)],
    ),
    "marketing_cube": (
        "ssssnnrr$",
        "campaign IS NULL AND visitor_type IS NULL AND nvl(traffic_source, 'No UTM') = 'No UTM'",
        [
            (None, None, None, None, 5, 3, 0.6, 2 / 3, 255),
            (None, None, "desktop", None, 3, 2, 2 / 3, 0.5, 205),
            (None, None, "mobile", None, 2, 1, 0.5, 1, 50),
            ("No UTM", None, None, None, 2, 1, 0.5, 1, 50),
            ("No UTM", None, "desktop", None, 1, 0, 0, 1, 0),
            ("No UTM", None, "mobile", None, 1, 1, 1, 1, 50),
        ],
    ),
    "device_performance": (
        "snrrn$r",
        EVERY,
        [
            ("desktop", 3, 0.6, 2 / 3, 3, 205, 205 / 3),
            ("mobile", 2, 0.4, 0.5, 1, 50, 25),
        ],
    ),
    "source_performance": (
        "snrrrr",
        EVERY,
        [
            ("search", 2, 0.4, 1, 0, 102.5),
            ("No UTM", 2, 0.4, 0.5, 1, 25),
            ("social", 1, 0.2, 0, None, 0),
        ],
    ),
    "campaign_performance": (
        "ssnrrr$",
        EVERY,
        [
            ("search", "brand", 2, 0.4, 1, 0, 205),
            ("No UTM", "No UTM", 2, 0.4, 0.5, 1, 50),
            ("social", "pilot", 1, 0.2, 0, None, 0),
        ],
    ),
    "visitor_type_share": (
        "snrr",
        EVERY,
        [("New", 3, 0.6, 2 / 3), ("Repeat", 2, 0.4, 0.5)],
    ),
    "page_exits": (
        "ssnnrnr",
        EVERY,
        [
            ("/home", "desktop", 2, 1, 0.5, 1, None),
            ("/cart", "desktop", 2, 1, 0.5, 0, 300),
            ("/lander", "mobile", 1, 1, 1, 0, None),
        ],
    ),
}

# A year later: three mobile sessions on /home, two with incorrect repeat flags, and a duplicate order.
NEXT_YEAR_CSV = {
    SESSIONS: """\
6,2024-12-05 10:00:00,10,0,social,pilot,ad2,mobile,NULL
7,2024-12-06 10:00:00,40,1,NULL,NULL,NULL,mobile,NULL
8,2024-12-06 10:00:00,40,1,NULL,NULL,NULL,mobile,NULL
""",
    PAGEVIEWS: "".join(f"{key},2024-12-06 10:00:00,{key},/home\n" for key in (6, 7, 8)),
    ORDERS: "".join(
        f"{key},2024-12-05 10:10:00,6,10,1,1,60.00,20.00\n" for key in (5, 6)
    ),
    REFUNDS: "5,2024-12-09 10:00:00,99,5,7.00\n",
}
NEXT_YEAR_CASES = {
    "duplicate_events": (
        "sntn$",
        EVERY,
        [(ORDERS.name, 5, datetime(2024, 12, 5, 10, 10), 2, 60)],
    ),
    "repeat_flag_mismatches": ("nnb", EVERY, [(6, 10, False), (7, 40, True)]),
    "growth_drivers": ("d$rrr", EVERY, [(date(2024, 10, 1), -55, 87.5, -175, 32.5)]),
    "buyer_cohorts": (
        "dinnr$$",
        "cohort_month != '2024-01-01'",
        [
            (DEC, 0, 1, 1, 1, 100, 100),
            (DEC, 12, 1, 1, 1, 113, 213),
            (MAR, 0, 1, 1, 1, 50, 50),
        ],
    ),
    "first_touch_revenue": (
        "ssn$$",
        EVERY,
        [
            ("search", "search", 2, 125, 100),
            ("search", "social", 2, 120, 113),
            ("No UTM", "No UTM", 1, 50, 50),
            ("social", "search", 1, 80, 50),
        ],
    ),
    "landing_page_device_mix": (
        "ssnrrnr",
        EVERY,
        [
            ("/home", "desktop", 2, 0.5, 0.4, 5, 0.4),
            ("/home", "mobile", 3, 1 / 3, 0.6, 5, 0.4),
            ("/lander", "mobile", 1, 1, 1, 1, 1),
        ],
    ),
    "landing_page_lift": (
        "snnrrr",
        EVERY,
        [("/home", 5, 2, 2.5, 0.8, -0.5 / sqrt(1.25)), ("/lander", 1, 1, 0.5, 2, 1)],
    ),
    "sql_fact_audit": (
        "sdn$n$n$",
        "month_start = '2024-12-01'",
        [
            (ORDERS.name, date(2024, 12, 1), 2, 120, 2, 120, 0, 0),
            (REFUNDS.name, date(2024, 12, 1), 1, 7, 0, 0, 1, 7),
        ],
    ),
}

# Synthetic invalid lines, appended to the valid shop data in a single raw export.
INVALID_CSV_LINES = {
    PRODUCTS: "+1,someday,Kite\n001,someday,\n",
    ITEMS: "8,2024-01-01 00:00:00,77,1,yes,-1,1\n9,2024-01-01 00:00:00,077,1,1,1,1\n",
}
VIOLATION_FILTER = "violation_count > 0"
RAW_EXPORT_CASES = {
    "malformed_fields": (
        "ssssn",
        EVERY,
        [
            ("e", PRODUCTS.name, "created_at", "someday", 2),
            ("e", ITEMS.name, "is_primary_item", "yes", 1),
        ],
    ),
    "validate_primary_keys": ("ssnn", VIOLATION_FILTER, [("e", PRODUCTS.name, 1, 2)]),
    "validate_foreign_keys": (
        "sssnn",
        VIOLATION_FILTER,
        [("e", ITEMS.name, "order_id", 2, 1)],
    ),
    "validate_column_rules": (
        "ssssn",
        VIOLATION_FILTER,
        [
            ("e", PRODUCTS.name, "product_name", "required", 1),
            ("e", ITEMS.name, "price_usd", "range", 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def later_dir(tmp_path_factory):
    typed_rows, raw_rows = {}, {}
    for table, csv_text in shops.VALID_CSV.items():
        typed_rows[table] = shops.parse_csv_rows(
            table, csv_text + NEXT_YEAR_CSV.get(table, "")
        )
        raw_rows[table] = [
            (*row, "e")
            for row in shops.records(csv_text + INVALID_CSV_LINES.get(table, ""))
        ]
    return shops.write_shop(tmp_path_factory.mktemp("later"), typed_rows, raw_rows)


@pytest.mark.parametrize("name", VALID_SHOP_CASES | NEXT_YEAR_CASES | RAW_EXPORT_CASES)
def test_query_returns_expected_types_and_rows(spark, sound_dir, later_dir, name):
    type_codes, row_filter, expected = (
        VALID_SHOP_CASES | NEXT_YEAR_CASES | RAW_EXPORT_CASES
    )[name]
    result_df = all_queries()[name](
        spark, sound_dir if name in VALID_SHOP_CASES else later_dir
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        TYPE_CODES[code] for code in type_codes
    ]
    assert_rows_equal(result_df.filter(row_filter), expected)


def test_activity_gaps_reports_late_starting_and_empty_tables(spark, tmp_path):
    shop = shops.make_valid_shop() | {
        PAGEVIEWS: [],
        ORDERS: shops.make_valid_shop()[ORDERS][-1:],
    }
    gaps_df = all_queries()["activity_gaps"](
        spark, shops.write_shop(tmp_path, shop, {})
    )
    first_day = date(2023, 12, 30)
    assert_rows_equal(
        gaps_df.filter("table_name != 'website_sessions'"),
        [(PAGEVIEWS.name, first_day, 72, None), (ORDERS.name, first_day, 71, None)],
    )
