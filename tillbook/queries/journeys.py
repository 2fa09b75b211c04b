"""Clickstream queries: checkout funnel, page exits and purchase probability."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import journeys
from tillbook.sources.tables import open_tables


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per device at each funnel step, from landing to order confirmation."""
    tables = open_tables(spark, data_dir)
    return journeys.checkout_funnel(tables.sessions, tables.pageviews)


CHECKOUT_FUNNEL_SQL = """
WITH trail AS (
    SELECT website_session_id, device_type,
           string_agg(CASE WHEN starts_with(pageview_url, '/product/') THEN '1'
                           WHEN pageview_url = '/basket' THEN '2'
                           WHEN pageview_url = '/delivery' THEN '3'
                           WHEN pageview_url = '/payment' THEN '4'
                           WHEN pageview_url = '/confirmation' THEN '5' ELSE '' END,
                      '' ORDER BY website_pageview_id) AS steps
    FROM website_pageviews JOIN website_sessions USING (website_session_id) GROUP BY ALL
), reached AS (
    SELECT device_type, step_number,
           count(*) FILTER (regexp_matches(steps, left('1.*2.*3.*4.*5.*', 3 * step_number)))
               AS sessions
    FROM (SELECT *, unnest(range(6))::INT AS step_number FROM trail) GROUP BY ALL
)
SELECT *, sessions / nullif(lag(sessions) OVER (PARTITION BY device_type ORDER BY step_number), 0)
              AS step_rate
FROM reached"""


def page_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exit rate and median time on page for each page and device."""
    tables = open_tables(spark, data_dir)
    return journeys.page_exits(tables.pageviews, tables.sessions, tables.orders)


PAGE_EXITS_SQL = """
WITH step AS (
    SELECT pageview_url, device_type,
           date_diff('second', v.created_at, lead(v.created_at)
               OVER (PARTITION BY website_session_id ORDER BY website_pageview_id)) AS stay,
           website_session_id IN (SELECT website_session_id FROM shop_orders) AS bought
    FROM website_pageviews v JOIN website_sessions USING (website_session_id)
)
SELECT pageview_url, device_type, count(*) AS pageviews, pageviews - count(stay) AS exits,
       exits / pageviews AS exit_rate,
       count(*) FILTER (stay IS NULL AND NOT bought) AS exits_without_order,
       median(stay) FILTER (stay >= 0) AS median_stay_seconds
FROM step GROUP BY pageview_url, device_type"""


def page_purchase_probability(
    spark: SparkSession, data_dir: str, horizon: int = 20
) -> DataFrame:
    """Estimate the purchase probability from each page using a Markov chain of page transitions."""
    tables = open_tables(spark, data_dir)
    transitions = journeys.page_transitions(
        tables.pageviews, tables.sessions, tables.orders
    )
    return journeys.purchase_probability(transitions, horizon)


PAGE_PURCHASE_PROBABILITY_SQL = """
WITH RECURSIVE hop AS (
    SELECT pageview_url AS here,
           lead(pageview_url) OVER (PARTITION BY website_session_id ORDER BY website_pageview_id)
               AS there,
           (website_session_id IN (SELECT website_session_id FROM shop_orders))::INT AS bought
    FROM website_pageviews SEMI JOIN website_sessions USING (website_session_id)
), walk AS (
    SELECT 0 AS taken, here AS page, count(*) AS moves, 0::DOUBLE AS chance FROM hop GROUP BY here
    UNION ALL
    SELECT origin.taken + 1, here, count(*), avg(if(there IS NULL, bought, onward.chance))
    FROM hop JOIN walk origin ON origin.page = here LEFT JOIN walk onward ON onward.page = there
    WHERE origin.taken < 20 GROUP BY origin.taken, here
)
SELECT page AS pageview_url, moves, chance AS purchase_probability FROM walk WHERE taken = 20"""
