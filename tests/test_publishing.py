"""Tests for star schema publishing, dashboard refreshes and the end-to-end CSV pipeline."""

from datetime import datetime

import pytest

from tests import shops
from tests.comparison import assert_rows_equal, collect_rows
from tests.stages import work_per_stage
from tillbook import Star, Store, open_star, open_tables
from tillbook.operators.star import RELATIONS
from tillbook.plans import end_to_end
from tillbook.plans.dashboard import refresh_dashboard
from tillbook.plans.end_to_end import run_folder
from tillbook.plans.star_schema import publish_star, write_star
from tillbook.queries.publishing import publish_star_schema
from tillbook.queries.sales import sales_kpis
from tillbook.schema import ORDERS, PAGEVIEWS, PRODUCTS, REFUNDS, SESSIONS


def test_star_schema_is_queryable_by_name_and_can_be_republished(
    spark, sound_dir, sound_star, tmp_path
):
    target = str(tmp_path)
    first_result = collect_rows(publish_star_schema(spark, sound_dir, target))
    assert_rows_equal(
        publish_star_schema(spark, sound_dir, target, database="shop"), first_result
    )

    for name in RELATIONS:
        assert spark.table(name).dtypes == spark.table(f"shop.{name}").dtypes
        assert spark.table(name).dtypes == sound_star[name].dtypes
        assert_rows_equal(spark.table(name), collect_rows(sound_star[name]))
    assert collect_rows(
        spark.sql("SELECT sum(net_revenue_usd) FROM shop.fact_orders")
    ) == [(200,)]

    assert all(
        target in file for file in open_star(spark, target).fact_orders.inputFiles()
    )
    assert collect_rows(sales_kpis(spark, target)) == collect_rows(
        sales_kpis(spark, sound_dir)
    )


def test_views_reflect_only_latest_committed_version(spark, sound_tables, tmp_path):
    def get_order_totals():
        return collect_rows(
            spark.sql("SELECT count(*), sum(net_revenue_usd) FROM live.fact_orders")
        )

    initial_shop = shops.make_valid_shop() | {
        ORDERS: shops.make_valid_shop()[ORDERS][:1]
    }
    publish_star(spark, shops.make_tables(spark, initial_shop), str(tmp_path), "live")
    write_star(Store(spark, str(tmp_path)).change(), sound_tables)
    assert get_order_totals() == [(1, 75)]
    publish_star(spark, sound_tables, str(tmp_path))
    assert get_order_totals() == [(4, 200)]


def test_publish_scans_pageviews_once_per_dependent_fact(spark, tmp_path):
    pageviews = [(key, datetime(2024, 1, 1), 1, "/home") for key in range(5000)]
    data_dir = shops.write_shop(
        tmp_path, shops.make_valid_shop() | {PAGEVIEWS: pageviews}, {}
    )
    with work_per_stage(spark) as stages:
        publish_star(spark, open_tables(spark, data_dir), f"{tmp_path}/star")
    assert sum(stage.rows_read for stage in stages) // len(pageviews) == 2


def make_date_edge_cases():
    shop = shops.make_valid_shop()
    early = datetime(2023, 3, 1)
    late = datetime(2025, 1, 1, 23, 59, 59)
    pageviews = [(8, early, None, None), (8, early, None, None), (9, None, 1, "/home")]
    orphan_order_shop = shops.with_updated_row(
        shop, ORDERS, 1, created_at=early, website_session_id=99
    )
    return {
        "traffic": shops.with_updated_row(shop, SESSIONS, 4, created_at=late)
        | {PAGEVIEWS: pageviews},
        "orphans": shops.with_updated_row(
            orphan_order_shop, REFUNDS, 1, created_at=late, order_item_id=99
        ),
        "undated": shop | {SESSIONS: [], PAGEVIEWS: pageviews[2:]},
        "no sales": shop | {ORDERS: [], REFUNDS: []},
        "empty": {},
    }


@pytest.mark.parametrize(
    "shop", make_date_edge_cases().values(), ids=make_date_edge_cases()
)
def test_published_date_dimension_covers_all_activity_in_edge_cases(
    spark, tmp_path, shop
):
    tables = shops.make_tables(spark, shop)
    dim_date_df = publish_star(spark, tables, str(tmp_path)).read("dim_date")
    assert_rows_equal(dim_date_df, collect_rows(Star(tables).dim_date))


def test_product_slicer_filters_product_and_refund_pages_but_not_model(
    spark, sound_star, tmp_path
):
    store = refresh_dashboard(
        spark, sound_star, str(tmp_path), product="product_name = 'Beta'"
    )
    totals = store.read("headline_by_page").filter("label IS NULL").collect()
    assert {
        row.page: [value for value in row[2:] if value is not None] for row in totals
    } == {
        "overview": [4, 255, 200, 63.75],
        "product": [105, 4, 63, 0.25],
        "marketing": [5, 3, 0.6, 2 / 3],
        "refund": [1, 30],
    }
    assert_rows_equal(store.read("refund_by_product"), [("Beta", 4, 1, 0.25, 30, 1)])
    assert store.read("fact_order_items").count() == 7


def test_dashboard_refresh_adds_labels_and_replaces_previous_version(
    spark, sound_star, tmp_path
):
    initial_shop = shops.make_valid_shop() | {ORDERS: []}
    refresh_dashboard(
        spark, Star(shops.make_tables(spark, initial_shop)), str(tmp_path)
    )
    store = refresh_dashboard(spark, sound_star, str(tmp_path))

    assert collect_rows(
        store.read("headline").select("total_orders", "net_revenue_usd")
    ) == [(4, 200)]
    item_counts_df = store.read("fact_order_items").groupBy("item_type").count()
    assert_rows_equal(item_counts_df, [("Primary", 4), ("Add-on", 3)])
    untagged_sessions_df = store.read("fact_sessions").filter("utm_source IS NULL")
    assert_rows_equal(
        untagged_sessions_df.select("visitor_type", "traffic_source", "campaign"),
        [("New", "No UTM", "No UTM"), ("Repeat", "No UTM", "No UTM")],
    )
    pages = {name.split("_")[0] for name in store.names} - {"dim", "fact", "headline"}
    assert pages == {"overview", "product", "marketing", "refund"}


@pytest.fixture
def deliveries(tmp_path):
    # The blank product name and the malformed record are synthetic.
    extra_products = {
        "good": "",
        "blank": "5,2024-01-01 00:00:00,  \n",
        "broken": "oops\n",
    }
    for name, line in extra_products.items():
        files = shops.VALID_CSV | {PRODUCTS: shops.VALID_CSV[PRODUCTS] + line}
        shops.write_export(tmp_path / "in" / name, files)
    return f"{tmp_path}/in"


def test_each_export_stops_at_first_failed_stage_and_rerun_skips_load(
    spark, deliveries, tmp_path
):
    for _ in range(2):
        assert_rows_equal(
            run_folder(spark, deliveries, f"{tmp_path}/out"),
            [
                ("good", "published", 0, 5, 4, 200),
                ("blank", "gate_failed", 1, None, None, None),
                ("broken", "load_failed", None, None, None, None),
            ],
        )

    def get_stage_versions(export_name):
        stages = ("", "/quality", "/star", "/analyses")
        return [
            Store(spark, f"{tmp_path}/out/{export_name}{stage}").version
            for stage in stages
        ]

    assert get_stage_versions("good") == [1, 2, 2, 2]
    assert get_stage_versions("blank") == [1, 2, 0, 0]
    assert get_stage_versions("broken") == [0, 0, 0, 0]
    assert len(Store(spark, f"{tmp_path}/out/good/analyses").names) == 10
    assert Store(spark, f"{tmp_path}/out/good").superseded_folders() == []


def test_crash_is_isolated_to_one_export_and_loaded_tables_stay_registered(
    spark, deliveries, tmp_path, monkeypatch
):
    monkeypatch.setattr(end_to_end, "run_analyses", lambda *_: 1 / 0)
    outcomes_df = run_folder(spark, deliveries, f"{tmp_path}/out", database="run")
    assert_rows_equal(
        outcomes_df.select("export_name", "outcome"),
        [("good", "crashed"), ("blank", "gate_failed"), ("broken", "load_failed")],
    )
    assert spark.table("run_blank.products").count() == 5
    assert not spark.catalog.tableExists("run_blank.fact_orders")
    assert spark.table("run_good.fact_orders").count() == 4
