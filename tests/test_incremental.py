"""Verify that incremental batch merges produce the same fact tables as a full rebuild."""

import pytest

from tests import shops
from tests.comparison import assert_rows_equal, get_query_plan, collect_rows
from tillbook import Star, Store
from tillbook.frames import create_small_df
from tillbook.incremental.merge import apply_batch_once, merge_into, sum_on_match
from tillbook.incremental.order_facts import (
    merge_order_batch,
    merge_orders,
    read_order_facts,
)
from tillbook.incremental.session_facts import merge_session_batch, read_session_facts
from tillbook.schema import ORDERS, PAGEVIEWS, REFUNDS, SESSIONS
from tillbook.sources.store import Change


def make_df_for_keys(spark, table, *keys):
    return shops.make_df(
        spark, table, [row for row in shops.make_valid_shop()[table] if row[0] in keys]
    )


@pytest.mark.parametrize("full_read_bytes", [0, 2**30], ids=["looked up", "read whole"])
def test_merging_out_of_order_data_matches_full_rebuild(
    spark, tmp_path, monkeypatch, full_read_bytes
):
    monkeypatch.setattr(
        "tillbook.incremental.merge.MAX_FULL_READ_BYTES", full_read_bytes
    )
    shop = shops.make_edge_case_shop(2)
    full_tables = shops.make_tables(spark, shop)
    orders_path = f"{tmp_path}/orders"
    sessions_path = f"{tmp_path}/sessions"
    for batch_id, batch_rows in enumerate(shops.split_into_random_batches(shop, 3)):
        batch = shops.make_tables(spark, batch_rows)
        merge_order_batch(
            orders_path, batch_id, batch.orders, batch.refunds, full_tables.sessions
        )
        merge_session_batch(
            sessions_path, batch_id, batch.sessions, batch.pageviews, batch.orders
        )

    for merged_df, rebuilt_df in [
        (read_order_facts(spark, orders_path), Star(full_tables).fact_orders),
        (read_session_facts(spark, sessions_path), Star(full_tables).fact_sessions),
    ]:
        assert merged_df.drop("merge_action").dtypes == rebuilt_df.dtypes
        assert_rows_equal(merged_df.drop("merge_action"), collect_rows(rebuilt_df))


def test_large_batch_with_duplicate_keys_merges_with_single_join(
    spark, configure, tmp_path, monkeypatch
):
    def upsert_spy(change, name, rows, key):
        plans.append(get_query_plan(rows))
        return original_upsert(change, name, rows, key)

    plans, original_upsert = [], Change.upsert
    monkeypatch.setattr(Change, "upsert", upsert_spy)
    monkeypatch.setattr("tillbook.incremental.merge.MAX_FULL_READ_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for keys in ([None, 1, 1, 2, 3], [3, 3, 4], [1, 3, 5, 5]):
        batch_df = create_small_df(
            spark, [(key, 1) for key in keys], "id long, total long"
        )
        with Store(spark, str(tmp_path)).change() as change:
            merged_df = merge_into(
                change, "table", batch_df, ["id"], sum_on_match("total")
            )
    assert_rows_equal(merged_df, [(1, 2), (3, 3), (5, 1), (5, 1)])
    assert (plans[-1].count("Join"), plans[-1].count("FileScan")) == (1, 3)


def test_refunds_are_applied_exactly_once_after_crash_and_batch_replay(
    spark, sound_tables, tmp_path
):
    target = str(tmp_path)
    sessions_df = sound_tables.sessions
    merge_order_batch(
        target,
        0,
        make_df_for_keys(spark, ORDERS, 1, 2, 3),
        make_df_for_keys(spark, REFUNDS, 1, 4),
        sessions_df,
    )
    batch = (
        make_df_for_keys(spark, ORDERS, 4),
        make_df_for_keys(spark, REFUNDS, 2, 3),
        sessions_df,
    )

    def crash_after_writing(change):
        merge_orders(change, *batch)
        raise OSError("cut off")

    with pytest.raises(OSError, match="cut off"):
        apply_batch_once(spark, target, 1, crash_after_writing)
    assert read_order_facts(spark, target).count() == 3
    assert [merge_order_batch(target, 1, *batch) for _ in range(2)] == [True, False]
    assert_rows_equal(
        read_order_facts(spark, target).select(
            "order_id", "refund_amount_usd", "merge_action"
        ),
        [(1, 25, "updated"), (2, 0, "kept"), (3, 0, "updated"), (4, 30, "inserted")],
    )


def test_late_arriving_pageview_with_lower_id_becomes_landing_page(spark, tmp_path):
    target = str(tmp_path)
    empty_orders_df = make_df_for_keys(spark, ORDERS)
    for batch_id, (session_ids, pageview_ids) in enumerate(
        [((1, 3), (2, 3, 4)), ((2,), (1,))]
    ):
        batch = (
            make_df_for_keys(spark, SESSIONS, *session_ids),
            make_df_for_keys(spark, PAGEVIEWS, *pageview_ids),
            empty_orders_df,
        )
        merge_session_batch(target, batch_id, *batch)

    columns = ["website_session_id", "landing_page", "pageview_count", "merge_action"]
    assert_rows_equal(
        read_session_facts(spark, target).select(*columns),
        [
            (1, "/home", 3, "updated"),
            (2, "/lander", 1, "inserted"),
            (3, None, 0, "kept"),
        ],
    )
    assert spark.read.parquet(f"{target}/v2-*/session_facts").count() == 2


def test_rejects_out_of_sequence_batch_id(spark, tmp_path):
    with pytest.raises(ValueError, match="expects batch 0"):
        apply_batch_once(spark, str(tmp_path), 1, lambda change: None)
    assert Store(spark, str(tmp_path)).version == 0
