"""Tests for the data quality checks, each triggered by updating one row of a valid dataset."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests import shops
from tests.comparison import collect_rows
from tillbook import Store
from tillbook.operators.quality import Check, failed_rows, quality_report
from tillbook.plans.gate import QualityGateError, run_quality_gate
from tillbook.schema import ITEMS, ORDERS, PAGEVIEWS, PRODUCTS, REFUNDS, SESSIONS

EARLY_TIMESTAMP = datetime(2020, 1, 1)
NEGATIVE_AMOUNT = Decimal("-0.01")

# (check, table, primary key of the updated row, new values, expected issue count)
CASES = [
    (Check.ORDER_LINKS, ORDERS, 1, {"website_session_id": 99}, 1),
    (Check.ORDER_LINKS, ORDERS, 1, {"primary_product_id": 99}, 1),
    (Check.ORDER_LINKS, SESSIONS, 1, {"user_id": 99}, 2),
    (Check.ORDER_BEFORE_SESSION, ORDERS, 1, {"created_at": EARLY_TIMESTAMP}, 1),
    (
        Check.ORDER_BEFORE_SESSION,
        ORDERS,
        1,
        {"created_at": datetime(2023, 12, 30, 10)},
        0,
    ),
    (Check.ITEM_LINKS, ITEMS, 2, {"order_id": 99}, 1),
    (Check.ITEM_LINKS, ITEMS, 2, {"product_id": 99}, 1),
    (Check.OVER_REFUND, REFUNDS, 2, {"refund_amount_usd": Decimal("40.01")}, 1),
    (Check.OVER_REFUND, ITEMS, 2, {"price_usd": NEGATIVE_AMOUNT}, 0),
    (Check.PAGEVIEW_LINKS, PAGEVIEWS, 1, {"website_session_id": 99}, 1),
    (Check.PAGEVIEW_LINKS, PAGEVIEWS, 1, {"created_at": EARLY_TIMESTAMP}, 1),
    (Check.REFUND_LINKS, REFUNDS, 1, {"order_item_id": 99}, 1),
    (Check.REFUND_LINKS, ORDERS, 4, {"order_id": 99}, 1),
    (Check.REFUND_LINKS, REFUNDS, 1, {"order_id": 2}, 1),
    (Check.REFUND_LINKS, REFUNDS, 4, {"created_at": datetime(2024, 3, 11)}, 1),
    (Check.ORDER_ROLLUP, ITEMS, 4, {"order_id": 99}, 1),
    (Check.ORDER_ROLLUP, ORDERS, 1, {"items_purchased": 2}, 1),
    (Check.ORDER_ROLLUP, ORDERS, 1, {"price_usd": Decimal("100.01")}, 1),
    (Check.ORDER_ROLLUP, ORDERS, 1, {"cogs_usd": Decimal("39.99")}, 1),
    (Check.ORDER_ROLLUP, ORDERS, 1, {"primary_product_id": 2}, 1),
    (Check.ORDER_ROLLUP, ITEMS, 1, {"is_primary_item": False}, 1),
    (Check.ORDER_ROLLUP, ITEMS, 2, {"is_primary_item": True, "product_id": 1}, 1),
    (Check.NEGATIVE_AMOUNTS, ORDERS, 1, {"items_purchased": 0}, 1),
    (
        Check.NEGATIVE_AMOUNTS,
        ITEMS,
        1,
        {"price_usd": NEGATIVE_AMOUNT, "cogs_usd": NEGATIVE_AMOUNT},
        1,
    ),
    (Check.NULL_TOKENS, SESSIONS, 1, {"utm_source": "null ", "http_referer": "\\N"}, 1),
    (Check.NULL_TOKENS, SESSIONS, 1, {"utm_source": " NULL", "device_type": "NULL"}, 0),
    (Check.BLANK_TEXT, PRODUCTS, 1, {"product_name": "  "}, 1),
    (Check.BLANK_TEXT, PAGEVIEWS, 1, {"pageview_url": "\t"}, 0),
]


@pytest.mark.parametrize(("check", "table", "key", "values", "issues"), CASES)
def test_check_reports_expected_issue_count(spark, check, table, key, values, issues):
    tables = shops.make_tables(
        spark, shops.with_updated_row(shops.make_valid_shop(), table, key, **values)
    )
    status = "FAIL" if issues else "PASS"
    assert collect_rows(quality_report(tables, [check])) == [
        (check.value, issues, status)
    ]


def test_valid_data_passes_quality_gate(spark, sound_tables, tmp_path):
    report = run_quality_gate(spark, sound_tables, str(tmp_path)).read("quality_report")
    assert collect_rows(report.select("issue_count", "status")) == [(0, "PASS")] * 10
    assert failed_rows(sound_tables).isEmpty()


def test_quality_gate_emits_full_report_before_raising(spark, tmp_path, caplog):
    shop = shops.with_updated_row(
        shops.make_valid_shop(), SESSIONS, 1, created_at=datetime(2024, 1, 1)
    )
    with caplog.at_level("INFO", "tillbook"), pytest.raises(
        QualityGateError
    ) as exc_info:
        run_quality_gate(spark, shops.make_tables(spark, shop), str(tmp_path))

    checks_by_issue_count = [
        Check.PAGEVIEW_LINKS.value,
        Check.ORDER_BEFORE_SESSION.value,
    ]
    assert exc_info.value.failed_checks == checks_by_issue_count
    assert all(check.value in caplog.text for check in Check)
    store = Store(spark, str(tmp_path))
    assert store.read("quality_report").filter("status = 'FAIL'").count() == 2
    assert collect_rows(store.read("reconciliation")) == [
        (4, 5, 5, 4, 7, 4, 255, 255, 55)
    ]
