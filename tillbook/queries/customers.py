"""Customer analytics: top spenders, retention, segmentation and marketing attribution."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import customers
from tillbook.plans.star_schema import open_star
from tillbook.queries.sql import ACTIVITY_CTES
from tillbook.sources.tables import open_tables


def top_users(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` users by lifetime net revenue."""
    return customers.top_users(open_star(spark, data_dir).fact_orders, count)


TOP_USERS_SQL = f"""{ACTIVITY_CTES}
SELECT user_id, count(order_id) AS orders, sum(price_usd - refunded) AS net_revenue_usd
FROM sale GROUP BY user_id QUALIFY row_number() OVER (ORDER BY -net_revenue_usd, user_id) <= 10"""


def buyer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative net revenue for monthly first-purchase cohorts."""
    return customers.buyer_cohorts(open_star(spark, data_dir).fact_orders)


BUYER_COHORTS_SQL = f"""{ACTIVITY_CTES}, buyer AS (
    SELECT user_id, date_trunc('month', min(day))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_buyers
    FROM sale GROUP BY user_id
)
SELECT cohort_month, date_diff('month', cohort_month, day)::INT AS months_since, cohort_buyers,
       count(DISTINCT user_id) AS active_buyers, active_buyers / cohort_buyers AS retention_rate,
       sum(price_usd - refunded) AS net_revenue_usd,
       sum(net_revenue_usd) OVER (PARTITION BY cohort_month ORDER BY months_since)
           AS cumulative_net_revenue_usd
FROM sale JOIN buyer USING (user_id) GROUP BY cohort_month, months_since, cohort_buyers"""


def first_touch_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by the buyer's first-touch source and the converting session's source."""
    tables = open_tables(spark, data_dir)
    return customers.first_touch_revenue(tables.orders, tables.sessions, tables.refunds)


FIRST_TOUCH_REVENUE_SQL = f"""{ACTIVITY_CTES}, touch AS (
    SELECT website_session_id, coalesce(utm_source, 'No UTM') AS closing_source,
           first_value(closing_source)
               OVER (PARTITION BY user_id ORDER BY created_at, website_session_id) AS first_source
    FROM website_sessions
)
SELECT first_source, closing_source, count(*) AS orders, sum(price_usd) AS gross_revenue_usd,
       sum(price_usd - refunded) AS net_revenue_usd
FROM sale JOIN touch USING (website_session_id) GROUP BY ALL"""


def shared_touch_revenue(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Compute orders and net revenue per source by linear attribution over recent sessions."""
    tables = open_tables(spark, data_dir)
    return customers.linear_attribution_revenue(
        tables.orders, tables.sessions, tables.refunds, days
    )


SHARED_TOUCH_REVENUE_SQL = f"""{ACTIVITY_CTES}, touch AS (
    SELECT recent.website_session_id, 1 / count(*) OVER (PARTITION BY order_id) AS part,
           part * (price_usd - refunded) AS usd
    FROM sale JOIN website_sessions closing USING (website_session_id)
    JOIN website_sessions recent ON recent.user_id = closing.user_id
        AND closing.created_at::DATE - recent.created_at::DATE BETWEEN 0 AND 29
)
SELECT coalesce(utm_source, 'No UTM') AS traffic_source,
       count(DISTINCT website_session_id) AS sessions, coalesce(sum(part), 0) AS credited_orders,
       coalesce(sum(usd), 0) AS credited_net_revenue_usd
FROM website_sessions LEFT JOIN touch USING (website_session_id) GROUP BY ALL"""


def time_to_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average sessions and days to a buyer's first order, by first-touch source."""
    return customers.time_to_first_order(open_star(spark, data_dir).fact_sessions)


TIME_TO_FIRST_ORDER_SQL = """
WITH history AS (
    SELECT website_session_id, user_id, row_number() OVER so_far AS visits,
           first_value(coalesce(utm_source, 'No UTM')) OVER so_far AS first_source,
           created_at::DATE - first_value(created_at::DATE) OVER so_far AS waited
    FROM website_sessions
    WINDOW so_far AS (PARTITION BY user_id ORDER BY created_at, website_session_id)
), closing AS (
    SELECT * FROM history SEMI JOIN shop_orders USING (website_session_id)
    QUALIFY visits = min(visits) OVER (PARTITION BY user_id)
)
SELECT first_source, count(*) AS buyers, count(*) FILTER (visits = 1) AS first_visit_buyers,
       avg(visits) AS average_visits, avg(waited) AS average_days
FROM closing GROUP BY first_source"""


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buyers and net revenue by order recency and frequency segment."""
    return customers.buyer_segments(open_star(spark, data_dir).fact_orders)


BUYER_SEGMENTS_SQL = f"""{ACTIVITY_CTES}, buyer AS (
    SELECT max(max(day)) OVER () - max(day) AS idle, count(*) AS placed,
           sum(price_usd - refunded) AS spent
    FROM sale GROUP BY user_id
)
SELECT list_max([low FOR low IN [0, 31, 91, 366] IF low <= idle]) AS idle_days_from,
       list_max([low FOR low IN [1, 2, 3, 5] IF low <= placed]) AS orders_from,
       count(*) AS buyers, sum(placed) AS orders, sum(spent) AS net_revenue_usd,
       net_revenue_usd::DOUBLE / buyers AS net_revenue_per_buyer_usd
FROM buyer GROUP BY 1, 2"""
