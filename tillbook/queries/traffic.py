"""Traffic metrics by marketing channel, device and page."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import traffic
from tillbook.plans.star_schema import open_star
from tillbook.queries.sql import ACTIVITY_CTES, expand_by_period
from tillbook.sources.tables import open_tables

_SOURCE = "coalesce(utm_source, 'No UTM') AS traffic_source"
_CAMPAIGN = "coalesce(utm_campaign, 'No UTM') AS campaign"
_VISITOR = "CASE WHEN is_repeat_session THEN 'Repeat' ELSE 'New' END AS visitor_type"
_SHARE_AND_CONVERSION = """count(*) AS sessions, count(*) / sum(count(*)) OVER () AS session_share,
       avg(bought) AS conversion_rate"""


def traffic_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rate and revenue per session by traffic source, campaign and device."""
    return traffic.traffic_conversion(open_star(spark, data_dir).fact_sessions)


TRAFFIC_CONVERSION_SQL = f"""{ACTIVITY_CTES}
SELECT utm_source, utm_campaign, device_type, count(bought) AS sessions,
       sum(bought)::BIGINT AS converted_sessions, sum(purchases)::BIGINT AS orders,
       avg(bought * 100) AS session_conversion_pct, avg(spent) AS revenue_per_session_usd
FROM visit GROUP BY ALL"""


def landing_page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounce and conversion rates by landing page and device."""
    return traffic.landing_page_performance(open_star(spark, data_dir).fact_sessions)


LANDING_PAGE_PERFORMANCE_SQL = f"""{ACTIVITY_CTES}
SELECT landing_page, device_type, count(bounced) AS sessions, avg(bounced * 100) AS bounce_pct,
       avg(bought * 100) AS conversion_pct
FROM visit WHERE landing_page IS NOT NULL GROUP BY ALL"""


def landing_page_device_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rate and device mix per landing page for a like-for-like comparison."""
    return traffic.landing_page_device_mix(open_star(spark, data_dir).fact_sessions)


LANDING_PAGE_DEVICE_MIX_SQL = f"""{ACTIVITY_CTES}, page AS (
    SELECT landing_page, count(*) AS page_sessions, avg(bought) AS page_conversion_rate
    FROM visit GROUP BY ALL
)
SELECT landing_page, device_type, count(*) AS sessions, avg(bought) AS conversion_rate,
       count(*) / page_sessions AS device_share, page_sessions, page_conversion_rate
FROM visit JOIN page USING (landing_page)
GROUP BY landing_page, device_type, page_sessions, page_conversion_rate"""


def landing_page_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each landing page's conversion lift over the rate expected from its device mix."""
    return traffic.landing_page_lift(open_star(spark, data_dir).fact_sessions)


LANDING_PAGE_LIFT_SQL = f"""{ACTIVITY_CTES}
SELECT landing_page, count(*) AS sessions, sum(bought)::BIGINT AS converted_sessions,
       sum(chance) AS expected_conversions, sum(bought) / nullif(sum(chance), 0) AS lift,
       sum(bought - chance) / nullif(sqrt(sum(chance * (1 - chance))), 0) AS z_score
FROM (SELECT *, avg(bought) OVER (PARTITION BY device_type) AS chance FROM visit WHERE pages > 0)
GROUP BY landing_page"""


def repeat_vs_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the conversion rates of repeat and new sessions."""
    return traffic.repeat_vs_new(open_star(spark, data_dir).fact_sessions)


REPEAT_VS_NEW_SQL = f"""{ACTIVITY_CTES}
SELECT is_repeat_session, count(bought) AS sessions, sum(bought)::BIGINT AS converted_sessions,
       avg(bought * 100) AS conversion_pct
FROM visit GROUP BY ALL"""


def visitor_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session share and conversion rate by visitor type (new or repeat)."""
    return traffic.visitor_type_share(open_star(spark, data_dir).fact_sessions)


VISITOR_TYPE_SHARE_SQL = f"""{ACTIVITY_CTES}
SELECT {_VISITOR}, {_SHARE_AND_CONVERSION} FROM visit GROUP BY visitor_type"""


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pages by pageviews, with the distinct session count for each."""
    return traffic.top_pages(open_star(spark, data_dir).fact_pageviews)


TOP_PAGES_SQL = """
SELECT pageview_url, sum(times)::BIGINT AS pageviews, count(*) AS sessions
FROM (SELECT pageview_url, website_session_id, count(*) AS times
      FROM website_pageviews GROUP BY ALL)
GROUP BY ALL"""


def traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sessions, conversion rate and revenue per session by month, quarter and year."""
    return traffic.traffic_trend(open_star(spark, data_dir).fact_sessions)


TRAFFIC_TREND_SQL = f"""{ACTIVITY_CTES}
SELECT grain, period_start, count(*) AS sessions, avg(bought) AS conversion_rate,
       avg(spent) AS revenue_per_session_usd
FROM {expand_by_period("visit")} GROUP BY ALL"""


def device_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session share, conversion rate, orders and revenue by device type."""
    return traffic.device_performance(open_star(spark, data_dir).fact_sessions)


DEVICE_PERFORMANCE_SQL = f"""{ACTIVITY_CTES}
SELECT device_type, {_SHARE_AND_CONVERSION}, sum(purchases)::BIGINT AS orders,
       sum(spent) AS gross_revenue_usd, avg(spent) AS revenue_per_session_usd
FROM visit GROUP BY device_type"""


def source_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session share, conversion rate, bounce rate and revenue per session by source."""
    return traffic.source_performance(open_star(spark, data_dir).fact_sessions)


SOURCE_PERFORMANCE_SQL = f"""{ACTIVITY_CTES}
SELECT {_SOURCE}, {_SHARE_AND_CONVERSION}, avg(bounced) AS bounce_rate,
       avg(spent) AS revenue_per_session_usd
FROM visit GROUP BY traffic_source"""


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sessions, conversion rate, bounce rate and revenue by source and campaign."""
    return traffic.campaign_performance(open_star(spark, data_dir).fact_sessions)


CAMPAIGN_PERFORMANCE_SQL = f"""{ACTIVITY_CTES}
SELECT {_SOURCE}, {_CAMPAIGN}, {_SHARE_AND_CONVERSION}, avg(bounced) AS bounce_rate,
       sum(spent) AS gross_revenue_usd
FROM visit GROUP BY traffic_source, campaign"""


def channel_device_trend(
    spark: SparkSession,
    data_dir: str,
    source: str = "zentaseek",
    campaign: str = "generic",
    grain: str = "quarter",
) -> DataFrame:
    """Compute conversion rate by device and period for a given source and campaign."""
    sessions_df = open_star(spark, data_dir).fact_sessions
    return traffic.channel_device_trend(sessions_df, source, campaign, grain)


CHANNEL_DEVICE_TREND_SQL = f"""{ACTIVITY_CTES}
SELECT date_trunc('quarter', day)::DATE AS quarter_start, device_type, count(*) AS sessions,
       sum(bought)::BIGINT AS converted_sessions, avg(bought) AS conversion_rate
FROM visit WHERE utm_source = 'zentaseek' AND utm_campaign = 'generic' GROUP BY ALL"""


def no_utm_referer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sessions with no UTM source by referer to separate organic from direct traffic."""
    return traffic.no_utm_referer_mix(open_tables(spark, data_dir).sessions)


NO_UTM_REFERER_MIX_SQL = """
SELECT http_referer, count(*) AS sessions, count(*) / sum(count(*)) OVER () AS session_share
FROM website_sessions WHERE utm_source IS NULL GROUP BY http_referer"""


def marketing_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session metrics over a cube of the marketing dimensions, with all subtotals."""
    return traffic.marketing_cube(open_star(spark, data_dir).fact_sessions)


MARKETING_CUBE_SQL = f"""{ACTIVITY_CTES}
SELECT traffic_source, campaign, device_type, visitor_type, count(*) AS total_sessions,
       sum(bought)::BIGINT AS converted_sessions, avg(bought) AS conversion_rate,
       avg(bounced) AS bounce_rate, sum(spent) AS gross_revenue_usd
FROM (SELECT *, {_SOURCE}, {_CAMPAIGN}, {_VISITOR} FROM visit)
GROUP BY CUBE (traffic_source, campaign, device_type, visitor_type) HAVING count(*) > 0"""
