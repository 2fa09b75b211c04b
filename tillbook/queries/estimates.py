"""Approximate distinct counts and quantiles, each with reference SQL for the exact values."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import sketches
from tillbook.plans.star_schema import open_star
from tillbook.sources.scratch import create_scratch_folder
from tillbook.sources.store import publish
from tillbook.sources.tables import open_tables


def approx_page_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sessions and users per page."""
    tables = open_tables(spark, data_dir)
    return sketches.page_reach(tables.pageviews, tables.sessions)


EXACT_PAGE_REACH_SQL = """
SELECT pageview_url, count(*), count(DISTINCT website_session_id), count(DISTINCT user_id)
FROM website_pageviews LEFT JOIN website_sessions USING (website_session_id) GROUP BY ALL"""


def approx_active_users(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate daily, rolling 7-day and rolling 30-day active users.

    The estimates use one compact sketch per day, published to ``target`` as ``daily_users``.
    :func:`tillbook.operators.sketches.active_users_between` can query these for any date range.
    """
    sketches_df = sketches.daily_user_sketches(open_tables(spark, data_dir).sessions)
    store = publish(
        spark,
        target or create_scratch_folder(spark, "active-users"),
        {"daily_users": sketches_df},
    )
    return sketches.rolling_active_users(store.read("daily_users"))


EXACT_ACTIVE_USERS_SQL = """
WITH calendar AS (
    SELECT unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE,
                                  INTERVAL 1 DAY))::DATE AS day
    FROM website_sessions
), seen AS (
    SELECT day, user_id, day - created_at::DATE AS days_ago
    FROM calendar LEFT JOIN website_sessions ON created_at::DATE BETWEEN day - 29 AND day
)
SELECT day, count(*) FILTER (days_ago = 0), count(DISTINCT user_id) FILTER (days_ago = 0),
       count(DISTINCT user_id) FILTER (days_ago < 7), count(DISTINCT user_id)
FROM seen GROUP BY day"""


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per year and device."""
    return sketches.order_value_quantiles(open_star(spark, data_dir).fact_orders)


SORTED_ORDER_VALUES_SQL = """
SELECT year(o.created_at), device_type, list(price_usd ORDER BY price_usd)
FROM shop_orders o JOIN website_sessions USING (website_session_id) GROUP BY ALL"""
