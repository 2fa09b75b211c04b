"""Hourly pageview and exact active session counts, updated from a stream of pageviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.dates import hour_start
from tillbook.incremental.merge import (
    global_batch_number,
    keep_first_on_match,
    merge_into,
    read_merged,
    sum_on_match,
)
from tillbook.sources.store import Change, Store
from tillbook.streaming.runner import start_merge_query

TABLE_NAME = "hourly_traffic"

# Tracks the (session, hour) pairs already seen, so that a session is counted once per hour.
_SESSION_HOURS_TABLE = "session_hours"


def _merge_batch(change: Change, pageviews: DataFrame) -> None:
    batch_number = global_batch_number(change)
    merge_key = ["website_session_id", "hour_start"]
    session_hours = (
        pageviews.withColumn("hour_start", hour_start("created_at"))
        .groupBy(*merge_key)
        .agg(count("*").alias("new_pageviews"))
        .withColumn("inserted_in", batch_number)
    )
    increments = (
        merge_into(
            change,
            _SESSION_HOURS_TABLE,
            session_hours,
            merge_key,
            keep_first_on_match("inserted_in"),
        )
        .groupBy("hour_start")
        .agg(
            F.sum("new_pageviews").alias("pageviews"),
            count_if(col("inserted_in") == batch_number).alias("active_sessions"),
        )
    )
    merge_into(
        change,
        TABLE_NAME,
        increments,
        ["hour_start"],
        sum_on_match("pageviews", "active_sessions"),
    )


def start_hourly_traffic(
    pageviews: DataFrame, target: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts in ``target``; a late pageview updates its event-time hour."""
    return start_merge_query(
        {"pageviews": pageviews}, target, _merge_batch, trigger_interval
    )


def read_hourly_traffic(spark: SparkSession, target: str) -> DataFrame:
    """Return ``(hour_start, pageviews, active_sessions)`` for each hour with pageviews."""
    schema = "hour_start timestamp_ntz, pageviews long, active_sessions long"
    return read_merged(Store(spark, target), TABLE_NAME, schema)
