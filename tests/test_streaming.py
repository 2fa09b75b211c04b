"""Tests that streaming jobs match batch results despite out-of-order data, restarts and replays."""

import os
from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests import shops
from tests.comparison import assert_rows_equal, collect_rows
from tests.stages import work_per_stage
from tillbook import Star, Store, open_tables
from tillbook.incremental.order_facts import merge_order_batch
from tillbook.incremental.session_facts import (
    merge_session_batch,
    merge_sessions,
    read_session_facts,
)
from tillbook.schema import (
    EXPORT_NAME_COLUMN,
    ITEMS,
    ORDERS,
    PAGEVIEWS,
    REFUNDS,
    SESSIONS,
)
from tillbook.streaming import jobs
from tillbook.streaming.daily_revenue import read_daily_revenue
from tillbook.streaming.hourly_traffic import read_hourly_traffic
from tillbook.streaming.over_refunds import read_open_alerts
from tillbook.streaming.pageview_ingest import (
    read_pageviews,
    read_quarantined_pageviews,
)
from tillbook.streaming.runner import read_parquet_stream, start_merge_query

SHOP = shops.make_edge_case_shop(1)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes input files, runs a job on them and returns the target path."""
    inbox = tmp_path / "inbox"
    target = f"{tmp_path}/target"

    def run_job(job, files, data_dir=None):
        version = Store(spark, target).version
        for subdir, (rows, schema) in files.items():
            shops.write_parquet(inbox / subdir / f"{version}.parquet", rows, schema)
        jobs.start(spark, job, str(inbox), target, data_dir).awaitTermination()
        return target

    return run_job


@pytest.fixture(params=[0, 2**30], ids=["looked up", "read whole"])
def stream_odd_shop(request, monkeypatch, deliver, odd_dir):
    monkeypatch.setattr("tillbook.incremental.merge.MAX_FULL_READ_BYTES", request.param)

    def stream_batches(job, *tables):
        for batch in shops.split_into_random_batches(SHOP, 3):
            target = deliver(
                job, {t.name: (batch[t], t.schema) for t in tables}, odd_dir
            )
        return target

    return stream_batches


def test_session_facts(spark, stream_odd_shop, odd_dir):
    target = stream_odd_shop("session-facts", SESSIONS, PAGEVIEWS, ORDERS)
    expected = collect_rows(Star(open_tables(spark, odd_dir)).fact_sessions)
    assert_rows_equal(read_session_facts(spark, target).drop("merge_action"), expected)


def test_merge_branches_do_not_rescan_source_files(spark, tmp_path, odd_dir):
    streams = {}
    rows_read = []
    target = f"{tmp_path}/target"
    for name, table in {
        "sessions": SESSIONS,
        "pageviews": PAGEVIEWS,
        "orders": ORDERS,
    }.items():
        shops.write_parquet(tmp_path / name / "0.parquet", SHOP[table], table.schema)
        streams[name] = read_parquet_stream(spark, f"{tmp_path}/{name}", table.schema)

    def merge_with_metrics(change, **batch_dfs):
        with work_per_stage(spark) as stages:
            merge_sessions(change, **batch_dfs)
        rows_read.extend(stage.rows_read for stage in stages)

    start_merge_query(streams, target, merge_with_metrics).awaitTermination()
    # Spark counts each cached block, here one per file, as a single row.
    assert max(rows_read) <= len(streams)
    expected = collect_rows(Star(open_tables(spark, odd_dir)).fact_sessions)
    assert_rows_equal(read_session_facts(spark, target).drop("merge_action"), expected)


def test_daily_revenue(spark, stream_odd_shop, odd_dir):
    target = stream_odd_shop("daily-revenue", ORDERS, REFUNDS)
    sums = map(F.sum, ["gross_revenue_usd", "refund_amount_usd", "net_revenue_usd"])
    orders_by_date = Star(open_tables(spark, odd_dir)).fact_orders.groupBy("order_date")
    assert_rows_equal(
        read_daily_revenue(spark, target),
        collect_rows(orders_by_date.agg(count("*"), *sums)),
    )


def test_hourly_traffic_counts_replayed_batch_once(spark, stream_odd_shop, deliver):
    target = stream_odd_shop("hourly-traffic", PAGEVIEWS)
    # Simulate a crash after the last batch is stored but before Spark checkpoints the commit.
    for commit_file in Path(target, "_progress", "commits").glob("*2*"):
        commit_file.unlink()
    deliver("hourly-traffic", {})
    assert Path(target, "_progress", "commits", "2").exists()

    sessions_by_hour = defaultdict(list)
    for _, created_at, session_id, _ in SHOP[PAGEVIEWS]:
        sessions_by_hour[created_at.replace(minute=0, second=0)].append(session_id)
    expected = [
        (hour, len(ids), len(set(ids))) for hour, ids in sessions_by_hour.items()
    ]
    assert_rows_equal(read_hourly_traffic(spark, target), expected)


def test_stream_merges_into_backfilled_session_facts(
    spark, deliver, tmp_path, sound_star
):
    backfill_batch, stream_batch = shops.split_into_random_batches(
        shops.make_valid_shop(), 2
    )
    tables = shops.make_tables(spark, backfill_batch)
    merge_session_batch(
        f"{tmp_path}/target", 0, tables.sessions, tables.pageviews, tables.orders
    )
    files = {
        table.name: (stream_batch[table], table.schema)
        for table in (SESSIONS, PAGEVIEWS, ORDERS)
    }
    merged_df = read_session_facts(spark, deliver("session-facts", files))
    assert_rows_equal(
        merged_df.drop("merge_action"), collect_rows(sound_star.fact_sessions)
    )


def test_daily_revenue_includes_backfills_before_and_after_stream(
    spark, deliver, tmp_path, sound_dir, sound_tables
):
    first_batch, stream_batch, last_batch = shops.split_into_random_batches(
        shops.make_valid_shop(), 3
    )

    def backfill(batch_id, batch):
        tables = shops.make_tables(spark, batch)
        target = f"{tmp_path}/target"
        return merge_order_batch(
            target, batch_id, tables.orders, tables.refunds, sound_tables.sessions
        )

    backfill(0, first_batch)
    files = {
        table.name: (stream_batch[table], table.schema) for table in (ORDERS, REFUNDS)
    }
    target = deliver("daily-revenue", files, sound_dir)
    assert [backfill(0, first_batch), backfill(1, last_batch)] == [False, True]
    daily_df = read_daily_revenue(spark, target).drop("order_date")
    assert_rows_equal(daily_df, [(2, 125, 25, 100), (1, 50, 0, 50), (1, 80, 30, 50)])


def test_stream_with_missing_checkpoint_fails_before_commit(spark, deliver):
    files = {PAGEVIEWS.name: (shops.make_valid_shop()[PAGEVIEWS], PAGEVIEWS.schema)}
    target = deliver("hourly-traffic", files)
    Path(target, "_progress").rename(Path(target, "_mislaid"))
    with pytest.raises(StreamingQueryException, match="count them twice"):
        deliver("hourly-traffic", {})
    assert not list(Path(target, "_progress").glob("commits/*"))
    assert collect_rows(read_hourly_traffic(spark, target).agg(F.sum("pageviews"))) == [
        (5,)
    ]


@pytest.mark.parametrize(
    "job, read",
    [
        ("pageview-ingest", read_pageviews),
        ("pageview-ingest", read_quarantined_pageviews),
        ("hourly-traffic", read_hourly_traffic),
        ("session-facts", read_session_facts),
        ("daily-revenue", read_daily_revenue),
        ("over-refunds", read_open_alerts),
    ],
)
def test_empty_inbox_produces_empty_typed_table(
    spark, deliver, tmp_path, sound_dir, job, read
):
    files = {
        table.name: ([], table.schema)
        for table in (SESSIONS, PAGEVIEWS, ORDERS, REFUNDS)
    }
    files["raw_website_pageviews"] = [], PAGEVIEWS.text_schema(EXPORT_NAME_COLUMN)
    for subdir in files:
        (tmp_path / "inbox" / subdir).mkdir(parents=True)
    no_input_df = read(spark, deliver(job, {}, sound_dir))
    assert no_input_df.isEmpty()
    assert no_input_df.dtypes == read(spark, deliver(job, files, sound_dir)).dtypes


def test_archives_processed_files(spark, configure, tmp_path):
    configure({"spark.sql.streaming.fileSource.cleaner.numThreads": "0"})
    inbox = tmp_path / "inbox"
    archive = tmp_path / "archive"
    target = f"{tmp_path}/target"
    for row in shops.make_valid_shop()[PAGEVIEWS][:2]:
        shops.write_parquet(
            inbox / PAGEVIEWS.name / f"{row[0]}.parquet", [row], PAGEVIEWS.schema
        )
        query = jobs.start(
            spark, "hourly-traffic", str(inbox), target, archive=str(archive)
        )
        query.awaitTermination()
    assert list(archive.rglob("1.parquet")) and not list(inbox.rglob("1.parquet"))
    assert_rows_equal(read_hourly_traffic(spark, target).select("pageviews"), [(2,)])


def test_running_job_processes_new_files_regardless_of_modification_time(
    spark, tmp_path
):
    first_row, *remaining_rows = shops.make_valid_shop()[PAGEVIEWS]
    inbox = tmp_path / "inbox" / PAGEVIEWS.name
    target = f"{tmp_path}/target"
    shops.write_parquet(inbox / "new.parquet", [first_row], PAGEVIEWS.schema)
    shops.write_parquet(tmp_path / "old.parquet", remaining_rows, PAGEVIEWS.schema)
    os.utime(tmp_path / "old.parquet", (10**9, 10**9))

    query = jobs.start(
        spark, "hourly-traffic", str(inbox.parent), target, every="1 second"
    )
    try:
        query.processAllAvailable()
        (tmp_path / "old.parquet").rename(inbox / "old.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    counts_df = read_hourly_traffic(spark, target).select(
        "pageviews", "active_sessions"
    )
    assert_rows_equal(counts_df, [(3, 1), (1, 1), (1, 1)])


def test_over_refunds(spark, stream_odd_shop):
    expected = []
    for item_id, *_, price, _ in SHOP[ITEMS]:
        refunds = [row for row in SHOP[REFUNDS] if row[2] == item_id]
        if refunds and (total := sum(row[4] for row in refunds)) > price:
            expected.append(
                (item_id, price, total, len(refunds), max(row[1] for row in refunds))
            )
    assert_rows_equal(
        read_open_alerts(spark, stream_odd_shop("over-refunds", REFUNDS)), expected
    )


def test_over_refund_alert_clears_and_reopens(spark, deliver, sound_dir):
    _, created_at, *_ = shops.make_valid_shop()[REFUNDS][0]
    steps = [("50.01", [(1, Decimal("50.01"))]), ("-0.01", []), ("5.00", [(1, 55)])]
    for refund_id, (amount, expected) in enumerate(steps):
        files = {
            REFUNDS.name: (
                [(refund_id, created_at, 1, 1, Decimal(amount))],
                REFUNDS.schema,
            )
        }
        target = deliver("over-refunds", files, sound_dir)
        assert_rows_equal(
            read_open_alerts(spark, target).select("order_item_id", "refunded_usd"),
            expected,
        )


def test_pageview_ingest_keeps_earliest_valid_row_per_key(spark, deliver):
    # The invalid rows are synthetic.
    invalid_rows = [
        ("1", "2020-01-01 00:00:00", "x", "/", "east"),
        ("4", None, "1", "", "east"),
    ]
    batches = [
        [
            ("1", "2024-01-01 10:00:01", "5", "/later", "east"),
            ("2", "2024-01-01 10:00:00", "5", "/\U0001f388", "east"),
            ("3", "2024-01-01 10:00:00.4", "5", "/z", "east"),
            invalid_rows[0],
        ],
        [
            ("+1", "2024-01-01 10:00:00", "9", "/earlier", "east"),
            ("02", "2024-01-01 10:00:00", "5", "/～", "east"),
            ("3", "2024-01-01 09:59:59.5", "6", "/a", "east"),
            ("3", "2024-01-01 10:00:00", "7", "/other", "west"),
            invalid_rows[1],
        ],
    ]
    for rows in batches:
        files = {
            "raw_website_pageviews": (rows, PAGEVIEWS.text_schema(EXPORT_NAME_COLUMN))
        }
        target = deliver("pageview-ingest", files)
    assert_rows_equal(
        read_pageviews(spark, target).select(
            EXPORT_NAME_COLUMN, PAGEVIEWS.key, "pageview_url"
        ),
        [
            ("east", 1, "/earlier"),
            ("east", 2, "/～"),
            ("east", 3, "/z"),
            ("west", 3, "/other"),
        ],
    )
    assert_rows_equal(read_quarantined_pageviews(spark, target), invalid_rows)
