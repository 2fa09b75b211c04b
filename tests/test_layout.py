"""Tests that the file layout enables data skipping for small merges and narrow date ranges."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.comparison import assert_rows_equal, get_query_plan, collect_rows
from tillbook import Star, Tables, open_star, slice_star
from tillbook.incremental.session_facts import merge_session_batch
from tillbook.plans import star_schema
from tillbook.plans.star_schema import publish_star, cluster_for_write
from tillbook.schema import FieldKind


@pytest.fixture
def two_years(spark, configure):
    """Build tables with two years of hourly rows and scale Spark's size thresholds to match."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    timestamp = expr(
        "TIMESTAMP_NTZ '2023-01-01' + make_dt_interval(0, CAST(id AS INT))"
    )

    def build_table(table):
        columns = [
            (
                timestamp
                if field.kind is FieldKind.TIME
                else col("id").cast(field.spark_type)
            )
            for field in table.fields
        ]
        return spark.range(2 * 365 * 24).select(columns).toDF(*table.columns)

    return Tables(build_table)


def matching_file_fraction(files, column, low, high):
    """Return the fraction of files whose min/max statistics overlap ``[low, high]``."""

    def overlaps_range(file):
        metadata = pq.read_metadata(file)
        stats = (
            metadata.row_group(0).column(metadata.schema.names.index(column)).statistics
        )
        return stats.min <= high and low <= stats.max

    matches = list(map(overlaps_range, files))
    return sum(matches) / len(matches)


def test_narrow_id_range_overlaps_few_merged_fact_files(two_years, tmp_path):
    merge_session_batch(
        str(tmp_path), 0, two_years.sessions, two_years.pageviews, two_years.orders
    )
    assert (
        0
        < matching_file_fraction(
            tmp_path.rglob("*.parquet"), "website_session_id", 9000, 9100
        )
        <= 0.25
    )


def test_month_filter_overlaps_few_published_fact_files(spark, two_years, tmp_path):
    publish_star(spark, two_years, str(tmp_path))
    may_slice = slice_star(
        open_star(spark, str(tmp_path)), date="year_month = '2024-05'"
    )
    for fact, date_column in [
        ("fact_sessions", "session_date"),
        ("fact_order_items", "order_date"),
    ]:
        files = tmp_path.rglob(f"{fact}/*.parquet")
        assert (
            0
            < matching_file_fraction(
                files, date_column, date(2024, 5, 1), date(2024, 5, 31)
            )
            <= 0.25
        )
        assert f"LessThanOrEqual({date_column},2024-05-31)" in get_query_plan(
            may_slice[fact]
        )
        assert may_slice[fact].count() == 31 * 24


def test_unsorted_pageviews_are_compressed_and_clustered_by_date_without_shuffle(
    spark, two_years, tmp_path, monkeypatch
):
    assert "Exchange" not in get_query_plan(
        cluster_for_write(Star(two_years), "fact_pageviews")
    )
    monkeypatch.setitem(star_schema.FILE_OPTIONS, "maxRecordsPerFile", 1000)
    unsorted_tables = Tables(
        lambda t: two_years[t].repartition(2).sortWithinPartitions(F.hash(t.key))
    )
    store = publish_star(spark, unsorted_tables, str(tmp_path))

    files = list(tmp_path.rglob("fact_pageviews/*.parquet"))
    assert (
        0
        < matching_file_fraction(
            files, "pageview_date", date(2024, 5, 1), date(2024, 5, 31)
        )
        <= 0.25
    )
    id_metadata = pq.read_metadata(files[0]).row_group(0).column(0)
    assert (
        id_metadata.compression == "ZSTD"
        and "DELTA_BINARY_PACKED" in id_metadata.encodings
    )
    for fact in ("fact_pageviews", "fact_orders"):
        assert_rows_equal(store.read(fact), collect_rows(Star(two_years)[fact]))
