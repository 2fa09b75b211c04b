"""Star schema queries: three dimension tables and five fact tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.star_schema import open_star
from tillbook.queries.sql import CALENDAR_CTES, ACTIVITY_CTES


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product, including unsold products, with its name and launch time."""
    return open_star(spark, data_dir).dim_product


DIM_PRODUCT_SQL = """
SELECT * EXCLUDE (created_at), created_at AS product_created_at FROM products"""


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user who has a session, with their first session timestamp."""
    return open_star(spark, data_dir).dim_user


DIM_USER_SQL = """
SELECT DISTINCT ON (user_id) user_id, created_at AS first_observed_session_at
FROM website_sessions ORDER BY user_id, created_at"""


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per date from the first to the last session, pageview, order or refund."""
    return open_star(spark, data_dir).dim_date


DIM_DATE_SQL = f"""{ACTIVITY_CTES}{CALENDAR_CTES}
SELECT day AS calendar_date, year(day)::INT AS calendar_year, month(day)::INT AS month_number,
       quarter(day)::INT AS quarter_number, strftime(day, '%Y-%m') AS year_month,
       strftime(day, '%Y%m')::INT AS year_month_sort
FROM calendar"""


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order that has a session, with refunds, margins and session attributes."""
    return open_star(spark, data_dir).fact_orders


_MARGINS = """price_usd - refunded AS net_revenue_usd, price_usd - cogs_usd AS gross_margin_usd,
       gross_margin_usd - refunded AS margin_after_refunds_usd"""

FACT_ORDERS_SQL = f"""{ACTIVITY_CTES}
SELECT order_id, sale.created_at, day AS order_date, website_session_id, sale.user_id,
       primary_product_id, items_purchased, price_usd AS gross_revenue_usd, cogs_usd,
       refunded AS refund_amount_usd, {_MARGINS},
       device_type, utm_source, utm_campaign, utm_content, http_referer, is_repeat_session
FROM sale JOIN website_sessions USING (website_session_id)"""


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item that has an order, with refunds, margins and the order date."""
    return open_star(spark, data_dir).fact_order_items


FACT_ORDER_ITEMS_SQL = f"""{ACTIVITY_CTES}
SELECT order_item_id, order_id, product_id, is_primary_item, created_at, day AS order_date, user_id,
       (SELECT o.website_session_id FROM shop_orders o WHERE o.order_id = unit.order_id)
           AS website_session_id,
       price_usd AS gross_revenue_usd, cogs_usd, refunded AS refund_amount_usd,
       paybacks AS refund_event_count, least(paybacks, 1)::INT AS is_refunded, {_MARGINS}
FROM unit"""


def fact_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each refund that has an item and order, with product, user, refund and order dates."""
    return open_star(spark, data_dir).fact_refunds


FACT_REFUNDS_SQL = f"""{ACTIVITY_CTES}
SELECT order_item_refund_id, order_item_id, order_id, product_id, user_id, created_at,
       day AS refund_date, sale_day AS order_date, refund_amount_usd
FROM payback"""


def fact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session, with landing page, pageviews, bounce, conversion and revenue."""
    return open_star(spark, data_dir).fact_sessions


FACT_SESSIONS_SQL = f"""{ACTIVITY_CTES}
SELECT website_session_id, created_at, day AS session_date, user_id, is_repeat_session,
       utm_source, utm_campaign, utm_content, device_type, http_referer, landing_page,
       pages AS pageview_count, coalesce(bounced, 0) AS is_bounce, purchases AS order_count,
       bought AS is_converted, spent AS gross_revenue_usd
FROM visit"""


def fact_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pageview, with its date."""
    return open_star(spark, data_dir).fact_pageviews


FACT_PAGEVIEWS_SQL = """
SELECT COLUMNS('_id$'), created_at, created_at::DATE AS pageview_date, pageview_url
FROM website_pageviews"""
