"""The ten key measures by calendar period and with date, product, user and marketing filters."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import slicing
from tillbook.operators.slicing import Condition
from tillbook.plans.star_schema import open_star
from tillbook.queries.sql import CALENDAR_CTES, ACTIVITY_CTES, expand_by_period

# Union of the four fact tables. Columns that do not apply to a fact are null.
_WITH_EVENTS = f"""{ACTIVITY_CTES}, event AS (
    SELECT 'sale' AS kind, day, user_id, price_usd AS price, refunded FROM sale
    UNION ALL BY NAME
    SELECT 'unit' AS kind, day, user_id, product_id, price_usd AS unit_price FROM unit
    UNION ALL BY NAME
    SELECT 'payback' AS kind, day, user_id, product_id, refund_amount_usd AS paid FROM payback
    UNION ALL BY NAME
    SELECT 'visit' AS kind, day, user_id, utm_source, device_type, bought, bounced FROM visit
)"""

_MEASURES = """count(price) AS total_orders, sum(price) AS gross_revenue_usd,
       sum(price - refunded) AS net_revenue_usd, avg(price) AS average_order_value_usd,
       count(bought) AS total_sessions, count(*) FILTER (bought = 1) AS converted_sessions,
       avg(bought) AS conversion_rate, avg(bounced) AS bounce_rate,
       sum(unit_price) AS product_gross_revenue_usd, sum(paid) AS refunds_by_refund_date_usd"""


def calendar_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key measures for every calendar day, month, quarter and year."""
    return slicing.calendar_measures(open_star(spark, data_dir))


CALENDAR_MEASURES_SQL = f"""{_WITH_EVENTS}{CALENDAR_CTES}
SELECT grain, period_start, {_MEASURES}
FROM {expand_by_period("calendar LEFT JOIN event USING (day)", "'day', 'month', 'quarter', 'year'")}
GROUP BY ALL"""


def measures_by_product_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key measures per product and month; order and session measures are shop-wide."""
    return slicing.product_month_measures(open_star(spark, data_dir))


MEASURES_BY_PRODUCT_AND_MONTH_SQL = f"""{_WITH_EVENTS}{CALENDAR_CTES}, shop AS (
    SELECT strftime(day, '%Y-%m') AS year_month, {_MEASURES}
    FROM calendar LEFT JOIN event USING (day) GROUP BY ALL
), own AS (
    SELECT product_id, strftime(day, '%Y-%m') AS year_month, sum(unit_price) AS sold,
           sum(paid) AS paid
    FROM event GROUP BY ALL
)
SELECT product_id, product_name,
       shop.* REPLACE (sold AS product_gross_revenue_usd, paid AS refunds_by_refund_date_usd)
FROM (SELECT *, unnest((SELECT list(year_month) FROM shop)) AS year_month FROM products)
JOIN shop USING (year_month) LEFT JOIN own USING (product_id, year_month)"""


def slice_by_date(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 11, 15),
    last_day: date = date(2025, 1, 15),
) -> DataFrame:
    """Return monthly key measures for a date range, filtering each fact on its own date column."""
    return slicing.monthly_measures(open_star(spark, data_dir), first_day, last_day)


SLICE_BY_DATE_SQL = f"""{_WITH_EVENTS}
SELECT year_month, {_MEASURES}
FROM (VALUES ('2024-11'), ('2024-12'), ('2025-01')) months (year_month)
LEFT JOIN event ON strftime(day, '%Y-%m') = year_month AND day BETWEEN '2024-11-15' AND '2025-01-15'
GROUP BY ALL"""


def slice_by_product(
    spark: SparkSession,
    data_dir: str,
    product: Condition = "product_created_at >= '2023-01-01'",
) -> DataFrame:
    """Return the key measures with a product filter, which applies only to items and refunds."""
    return slicing.product_measures(open_star(spark, data_dir), product)


SLICE_BY_PRODUCT_SQL = f"""{_WITH_EVENTS}, chosen AS (
    SELECT product_id FROM products WHERE year(created_at) >= 2023
)
SELECT (SELECT count(*) FROM chosen) AS selected_products, {_MEASURES}
FROM event WHERE kind IN ('sale', 'visit') OR product_id IN (FROM chosen)"""


def slice_by_user(
    spark: SparkSession,
    data_dir: str,
    user: Condition = "year(first_observed_session_at) = 2023",
) -> DataFrame:
    """Return the key measures per user matching the filter, which applies to all four facts."""
    return slicing.user_measures(open_star(spark, data_dir), user)


SLICE_BY_USER_SQL = f"""{_WITH_EVENTS}
SELECT user_id, {_MEASURES}
FROM event GROUP BY user_id HAVING year(min(day) FILTER (kind = 'visit')) = 2023"""


def slice_by_marketing(
    spark: SparkSession,
    data_dir: str,
    marketing: Condition = "device_type = 'mobile' AND traffic_source = 'No UTM'",
    days: Condition | None = "calendar_date BETWEEN '2024-01-01' AND '2024-12-31'",
    product: Condition | None = None,
    user: Condition | None = None,
) -> DataFrame:
    """Return the key measures with a marketing filter (sessions only) and any other filters."""
    star = open_star(spark, data_dir)
    sliced = slicing.slice_star(
        star, date=days, product=product, user=user, marketing=marketing
    )
    return slicing.evaluate(sliced)


SLICE_BY_MARKETING_SQL = f"""{_WITH_EVENTS}
SELECT {_MEASURES}
FROM event
WHERE year(day) = 2024
  AND (kind <> 'visit' OR device_type = 'mobile' AND (utm_source IS NULL OR utm_source = 'No UTM'))
"""
