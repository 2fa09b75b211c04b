"""Data anomalies that pass the quality gate but still distort the reports."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import anomalies
from tillbook.sources.tables import open_tables


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate pageviews, orders and refunds, and the amounts they overcount."""
    return anomalies.duplicate_events(open_tables(spark, data_dir))


DUPLICATE_EVENTS_SQL = """
WITH event AS (
    SELECT 'website_pageviews' AS table_name, website_pageview_id AS id, created_at,
           [website_session_id] AS numbers, pageview_url AS detail, NULL::DECIMAL(12, 2) AS usd
    FROM website_pageviews
    UNION ALL
    SELECT 'shop_orders', order_id, created_at,
           [website_session_id, user_id, primary_product_id, items_purchased], cogs_usd::TEXT,
           price_usd
    FROM shop_orders
    UNION ALL
    SELECT 'order_item_refunds', order_item_refund_id, created_at, [order_item_id, order_id], '',
           refund_amount_usd
    FROM order_item_refunds
)
SELECT table_name, min(id) AS first_id, created_at, count(*) AS copies,
       sum(usd) - usd AS surplus_usd
FROM event GROUP BY table_name, created_at, numbers, detail, usd HAVING copies > 1"""


def repeat_flag_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions whose repeat flag is inconsistent with the user's session history."""
    return anomalies.repeat_flag_mismatches(open_tables(spark, data_dir).sessions)


REPEAT_FLAG_MISMATCHES_SQL = """
SELECT website_session_id, user_id, is_repeat_session FROM website_sessions
QUALIFY is_repeat_session
    <> (row_number() OVER (PARTITION BY user_id ORDER BY created_at, website_session_id) > 1)"""


def activity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in sessions, pageviews or orders, with each gap's expected row count."""
    return anomalies.activity_gaps(open_tables(spark, data_dir))


ACTIVITY_GAPS_SQL = """
WITH event AS (
    SELECT 'website_sessions' AS table_name, created_at::DATE AS day FROM website_sessions
    UNION ALL SELECT 'website_pageviews', created_at::DATE FROM website_pageviews
    UNION ALL SELECT 'shop_orders', created_at::DATE FROM shop_orders
), active AS (
    SELECT table_name, day, count(*) AS events, max(day) OVER () AS last_day
    FROM event GROUP BY table_name, day
)
SELECT table_name, this.day + 1 AS first_idle_date,
       (coalesce(min(other.day) FILTER (other.day > this.day), max(this.last_day) + 1)
           - this.day - 1)::INT AS idle_days,
       idle_days * sum(other.events) FILTER (this.day - other.day BETWEEN 0 AND 27)
           / least(28, this.day - min(other.day) + 1) AS expected_rows
FROM active this JOIN active other USING (table_name)
GROUP BY table_name, this.day HAVING idle_days > 0
UNION ALL
SELECT feed, min(day),
       (coalesce(min(day) FILTER (table_name = feed), max(day) + 1) - min(day))::INT AS late, NULL
FROM (SELECT *, unnest(['website_sessions', 'website_pageviews', 'shop_orders']) AS feed
      FROM active)
GROUP BY feed HAVING late > 0"""
