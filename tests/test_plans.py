"""Tests that physical query plans scale to large and skewed tables."""

import re
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    pmod,
    spark_partition_id,
    timestamp_seconds,
    when,
    xxhash64,
)

from tests.comparison import get_query_plan
from tillbook import Star, Tables, open_star, open_tables, slice_star
from tillbook.joins import prune_by_id_ranges, splittable
from tillbook.operators.constraints import with_orphan_flag
from tillbook.operators.customers import first_touch_revenue, time_to_first_order
from tillbook.operators.products import product_performance
from tillbook.operators.quality import (
    Check,
    order_integrity_issues,
    order_rollup_mismatches,
    pageview_integrity_issues,
    quality_report,
)
from tillbook.queries import sales, traffic
from tillbook.queries.catalog import all_queries
from tillbook.schema import EXPORT_NAME_COLUMN, PAGEVIEWS, FieldKind

# These modules write tables or broadcast after a size check, so their final plans are uninformative.
JOB_MODULES = ("publishing", "predictions", "journeys", "validation")
REPORTS = {
    name: q
    for name, q in all_queries().items()
    if not q.__module__.endswith(JOB_MODULES)
}

# These reports use a single-partition window over just one row per calendar period or revenue band.
BOUNDED_WINDOWS = {
    "monthly_sales_growth",
    "yearly_sales_growth",
    "order_seasonality",
    "refund_delays",
    "product_mix",
}


@pytest.fixture(autouse=True)
def whole_scan_details(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize("name", REPORTS)
def test_report_avoids_python_udfs_and_single_node_bottlenecks(
    spark, configure, sound_dir, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_query_plan(REPORTS[name](spark, sound_dir))
    assert not re.search("Python|Pandas|CartesianProduct|Broadcast", plan)
    global_window = re.search(
        r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan
    )
    assert bool(global_window) == (name in BOUNDED_WINDOWS)


def test_report_scans_only_required_tables_and_columns(spark, sound_dir):
    plan = get_query_plan(traffic.repeat_vs_new(spark, sound_dir))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "website_session_id:bigint",
        "website_session_id:bigint,is_repeat_session:boolean",
    ]
    assert "website_pageviews" not in plan
    assert "pageview_url" not in get_query_plan(
        traffic.source_performance(spark, sound_dir)
    )
    assert "order_item_refunds" not in get_query_plan(
        sales.monthly_sales_growth(spark, sound_dir)
    )


def test_missing_table_fails_only_dependent_reports(spark, sound_dir, tmp_path):
    shutil.copy(f"{sound_dir}/website_pageviews.parquet", tmp_path)
    assert traffic.top_pages(spark, str(tmp_path)).count() == 3
    for query in (
        traffic.landing_page_performance,
        sales.sales_kpis,
        sales.peak_months,
    ):
        with pytest.raises(FileNotFoundError, match="parquet is missing"):
            query(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="parquet is missing"):
        traffic.no_utm_referer_mix(spark, f"{tmp_path}/mistyped")


def test_quality_report_scans_pageviews_once(spark, sound_dir):
    plan = get_query_plan(quality_report(open_tables(spark, sound_dir)))
    assert plan.count("website_pageviews.parquet") == 1


def test_pageview_integrity_check_uses_shuffled_hash_join(spark, configure, sound_dir):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_query_plan(
        quality_report(open_tables(spark, sound_dir), [Check.PAGEVIEW_LINKS])
    )
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_date_slice_prunes_pageviews_by_session_id(spark, sound_dir):
    sliced = slice_star(open_star(spark, sound_dir), date="year_month = '2024-01'")
    (scan,) = re.findall(
        r"FileScan.*website_pageviews.parquet.*", get_query_plan(sliced.fact_sessions)
    )
    assert (
        "GreaterThanOrEqual(website_session_id,3)" in scan and "created_at" not in scan
    )


def test_filters_are_pushed_down_to_scans(spark, sound_dir):
    assert "EqualTo(utm_source,search)" in get_query_plan(
        traffic.channel_device_trend(spark, sound_dir, source="search")
    )
    sliced = slice_star(
        open_star(spark, sound_dir), date="calendar_date >= '2024-01-01'"
    )
    assert "GreaterThanOrEqual(created_at," in get_query_plan(sliced.fact_orders)


def test_lookup_is_pruned_to_batch_id_ranges(spark, sound_dir, sound_tables):
    batch_df = sound_tables.orders.where("order_id > 2")
    pruned_df = prune_by_id_ranges(
        open_tables(spark, sound_dir).sessions, batch_df, "website_session_id"
    )
    assert "GreaterThanOrEqual(website_session_id,5)" in get_query_plan(pruned_df)
    assert sorted(row.website_session_id for row in pruned_df.collect()) == [2, 5]


def test_session_fact_shuffles_each_table_once(spark, configure, sound_dir):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        get_query_plan(open_star(spark, sound_dir).fact_sessions).count("Exchange") == 3
    )


@pytest.fixture
def hot_tables(spark, configure):
    """Build skewed tables (a third of foreign keys are 0) and scale down Spark's size thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )

    def build_column(field):
        noise = pmod(xxhash64("id", lit(field.name)), lit(10**7))
        if field.kind is FieldKind.ID:
            return when(noise % 3 == 0, 0).otherwise(col("id"))
        return timestamp_seconds(noise) if field.kind is FieldKind.TIME else noise

    def build_table(table):
        other_columns = [
            build_column(field).cast(field.spark_type) for field in table.fields[1:]
        ]
        return (
            spark.range(60_000, numPartitions=8)
            .select("id", *other_columns)
            .toDF(*table.columns)
        )

    return Tables(build_table)


def get_skew_join_keys(df):
    df.collect()
    return set(re.findall(r"Join\(skew=true\) \[(\w+)#", get_query_plan(df)))


def test_pageview_integrity_check_spreads_skewed_session_across_partitions(hot_tables):
    issues_df = pageview_integrity_issues(hot_tables.pageviews, hot_tables.sessions)
    session_partitions = issues_df.select(
        "website_session_id", spark_partition_id()
    ).collect()
    assert (
        len(
            {
                partition_id
                for session_id, partition_id in session_partitions
                if session_id == 0
            }
        )
        > 8
    )


def test_order_rollup_partition_count_scales_with_row_count(
    hot_tables, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m"})
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m"})
    monkeypatch.setattr("tillbook.joins._HASHED_ROWS_PER_TASK", 1000)
    mismatches_df = order_rollup_mismatches(hot_tables.orders, hot_tables.items)
    rows_per_partition = Counter(
        partition_id
        for (partition_id,) in mismatches_df.select(spark_partition_id()).collect()
    )
    assert rows_per_partition.total() == 60_000
    assert max(rows_per_partition.values()) < 1200


def test_order_fact_uses_skew_join_on_session_id(hot_tables):
    revenue_df = Star(hot_tables).fact_orders.agg(F.sum("net_revenue_usd"))
    assert get_skew_join_keys(revenue_df) == {"website_session_id"}


def test_pageview_orphan_check_uses_skew_join(hot_tables):
    def with_export_name(table):
        return hot_tables[table].withColumn(
            EXPORT_NAME_COLUMN, (col(table.key) < 0).cast("int")
        )

    flagged_df = with_orphan_flag(
        with_export_name(PAGEVIEWS), PAGEVIEWS, with_export_name
    )
    assert get_skew_join_keys(flagged_df.agg(max_by(PAGEVIEWS.key, "is_orphan")))


def test_integrity_checks_refunds_and_first_touch_use_skew_joins(hot_tables):
    orders_df = hot_tables.orders
    sessions_df = hot_tables.sessions
    issues_df = order_integrity_issues(orders_df, sessions_df, hot_tables.products).agg(
        count("*")
    )
    assert get_skew_join_keys(issues_df) == {"website_session_id", "primary_product_id"}
    refunds_df = Star(hot_tables).fact_refunds.agg(
        F.max("product_id"), F.max("user_id")
    )
    assert get_skew_join_keys(refunds_df) == {"order_item_id", "order_id"}
    first_touch_df = first_touch_revenue(orders_df, sessions_df, hot_tables.refunds)
    assert "website_session_id" in get_skew_join_keys(
        first_touch_df.agg(F.sum("net_revenue_usd"))
    )


def test_time_to_first_order_uses_skew_join_on_user_id(hot_tables):
    assert "user_id" in get_skew_join_keys(
        time_to_first_order(Star(hot_tables).fact_sessions)
    )


def test_product_performance_uses_skew_joins_on_order_and_product_ids(hot_tables):
    star = Star(hot_tables)
    report = product_performance(star.fact_order_items, star.dim_product).limit(1)
    assert get_skew_join_keys(report) == {"order_id", "product_id"}


def test_skew_join_with_aggregate_requires_splittable(hot_tables):
    users_df = Star(hot_tables).dim_user

    def get_latest_session_time(lookup_df):
        return hot_tables.sessions.join(lookup_df, "user_id").agg(F.max("created_at"))

    assert get_skew_join_keys(get_latest_session_time(users_df)) == set()
    assert get_skew_join_keys(get_latest_session_time(splittable(users_df))) == {
        "user_id"
    }
