"""Tests for incremental appends, source reconciliation and certification. Bad data is synthetic."""

import pytest

from tests import shops
from tests.comparison import assert_rows_equal, get_query_plan, collect_rows
from tillbook import Store, open_star, open_tables
from tillbook.operators.quality import Check
from tillbook.plans.append import append_deliveries
from tillbook.plans.certification import certify, quarantine_summary
from tillbook.plans.load import load_csv_exports
from tillbook.plans.reconciliation import ReconciliationError, reconcile
from tillbook.plans.staging import Staging
from tillbook.schema import (
    ITEMS,
    ORDERS,
    PAGEVIEWS,
    PRODUCTS,
    REFUNDS,
    SESSIONS,
    TABLES,
)
from tillbook.sources.exports import Export

TIME = "2024-04-01 00:00:00"


def test_append_is_idempotent_and_rejects_deliveries_with_invalid_rows(spark, tmp_path):
    def append_batch(batch_id, **files_by_shop):
        exports = []
        for shop, files in files_by_shop.items():
            all_files = dict.fromkeys(TABLES, "") | files
            source = shops.write_export(tmp_path / f"{shop}{batch_id}", all_files)
            exports.append(Export(shop, source, f"{tmp_path}/out/{shop}"))
        return append_deliveries(spark, exports).filter("delivered_rows > 0")

    append_batch(1, sound=shops.VALID_CSV, faulty=shops.VALID_CSV)
    increment = {
        PRODUCTS: "+01,2023-01-01 08:00:00.2,Alpha\n",
        PAGEVIEWS: f"6,{TIME},5,/new\n",
    }
    invalid_files = {
        PRODUCTS: "1,2023-01-01 08:00:00,alpha\n",
        REFUNDS: f"5,{TIME},99,1,1.00\n6,{TIME},1,1,1.00\n6,{TIME},1,1,1.00\n",
    }
    assert_rows_equal(
        append_batch(2, sound=increment, faulty=increment | invalid_files),
        [
            ("sound", PRODUCTS.name, 1, 0, 1, "loaded", 4),
            ("sound", PAGEVIEWS.name, 1, 0, 0, "loaded", 6),
            ("faulty", PRODUCTS.name, 1, 1, 0, "failed", 4),
            ("faulty", PAGEVIEWS.name, 1, 0, 0, "failed", 5),
            ("faulty", REFUNDS.name, 3, 3, 0, "failed", 4),
        ],
    )
    assert_rows_equal(
        append_batch(3, sound=increment).select("known_rows", "stored_rows"),
        [(1, 4), (1, 6)],
    )
    pageviews = shops.parse_csv_rows(
        PAGEVIEWS, shops.VALID_CSV[PAGEVIEWS] + increment[PAGEVIEWS]
    )
    assert_rows_equal(open_tables(spark, f"{tmp_path}/out/sound").pageviews, pageviews)


def test_append_validates_rows_inside_and_outside_stored_id_range_without_shuffle(
    spark, tmp_path, monkeypatch
):
    def append_batch(batch_id, files):
        source = shops.write_export(
            tmp_path / str(batch_id), dict.fromkeys(TABLES, "") | files
        )
        report = append_deliveries(
            spark, [Export("shop", source, f"{tmp_path}/out/shop")]
        )
        return report.filter(report.table_name == PAGEVIEWS.name).select(
            report.columns[2:]
        )

    def make_pageviews_csv(*keys, session_id=1, url="/home"):
        return "".join(f"{key},{TIME},{session_id},{url}\n" for key in keys)

    def write_and_capture_plan(staging, name, df, *partition_by):
        plans[name] = get_query_plan(df)
        return original_write(staging, name, df, *partition_by)

    plans, original_write = {}, Staging.write
    monkeypatch.setattr(Staging, "write", write_and_capture_plan)
    append_batch(1, shops.VALID_CSV | {PAGEVIEWS: make_pageviews_csv(10, 12, 14, 16)})
    existing_csv = make_pageviews_csv(10, 16)
    new_csv = make_pageviews_csv(9, 11, 17)
    invalid_csv = (
        make_pageviews_csv(12, 12, 20, 20, "x", "y")
        + make_pageviews_csv(14, url="/other")
        + make_pageviews_csv(13, 21, session_id=99)
    )
    assert_rows_equal(
        append_batch(2, {PAGEVIEWS: existing_csv + new_csv + invalid_csv}),
        [(14, 9, 2, "failed", 4)],
    )
    assert not any("Exchange hashpartitioning" in plans[table.name] for table in TABLES)


def test_reconcile_logs_and_raises_on_one_cent_mismatch(spark, tmp_path, caplog):
    source = shops.write_export(tmp_path / "shop", shops.VALID_CSV)
    target = f"{tmp_path}/out"
    load_csv_exports(spark, source, target)
    reconcile(spark, source, target)
    caplog.clear()

    modified_orders_csv = shops.VALID_CSV[ORDERS].replace("25.00", "25.01")
    shops.write_export(tmp_path / "shop", {ORDERS: modified_orders_csv})
    with pytest.raises(ReconciliationError, match="source: shop/shop_orders$"):
        reconcile(spark, source, target)
    assert "255.01" in caplog.text and caplog.text.count("PASS") == 5
    assert Store(spark, target).version == 1


def test_reconcile_checks_control_totals(spark, sound_dir, tmp_path):
    control_totals = ["4,", "5,", "6,", "4,255", "7,255.00", "4,55"]
    lines = [
        f"{table.name},{totals}\n" for table, totals in zip(TABLES, control_totals)
    ]
    (tmp_path / "totals.csv").write_text("table,rows,money\n" + "".join(lines))
    with pytest.raises(ReconciliationError, match=r"source: \w+/website_pageviews$"):
        reconcile(spark, f"{tmp_path}/totals.csv", sound_dir)


def test_quarantine_cascades_to_entire_sale_or_session(spark, tmp_path):
    shop = shops.with_updated_row(shops.make_valid_shop(), REFUNDS, 1, order_id=2)
    shop = shops.with_updated_row(shop, SESSIONS, 2, device_type=" ")
    shop = shops.with_updated_row(shop, SESSIONS, 5, utm_source="NULL")
    store = certify(spark, shops.make_tables(spark, shop), str(tmp_path))
    assert_rows_equal(
        quarantine_summary(store),
        [
            (PRODUCTS.name, 0, 0, 4, None, None),
            (SESSIONS.name, 1, 0, 4, None, None),
            (PAGEVIEWS.name, 0, 1, 4, None, None),
            (ORDERS.name, 0, 2, 2, 105, 150),
            (ITEMS.name, 0, 4, 3, 105, 150),
            (REFUNDS.name, 1, 2, 1, 30, 25),
        ],
    )
    quarantined_df = store.read("quarantined_order_item_refunds")
    reasons = dict(collect_rows(quarantined_df.select(REFUNDS.key, "reason")))
    assert (reasons[1], reasons[2]) == (
        Check.REFUND_LINKS.value,
        "Its sale was set aside",
    )
    orders_df = open_star(spark, f"{tmp_path}/star").fact_orders
    assert_rows_equal(
        orders_df.select("utm_source", "net_revenue_usd"), [("search", 25), (None, 50)]
    )
