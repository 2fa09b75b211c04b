"""Sales, growth and margin metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import sales
from tillbook.plans.star_schema import open_star
from tillbook.queries.sql import ACTIVITY_CTES, expand_by_period


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall orders, buyers, units, revenue, refunds, average order value and margin."""
    return sales.sales_kpis(open_star(spark, data_dir).fact_orders)


SALES_KPIS_SQL = f"""{ACTIVITY_CTES}
SELECT count(order_id) AS orders, (SELECT count(*) FROM (SELECT DISTINCT user_id FROM sale))
           AS purchasing_users,
       sum(items_purchased)::BIGINT AS units, sum(price_usd) AS gross_revenue_usd,
       sum(refunded) AS refunds_usd, sum(price_usd - refunded) AS net_revenue_usd,
       avg(price_usd) AS average_order_value_usd,
       sum(price_usd - refunded - cogs_usd) AS margin_after_refunds_usd
FROM sale"""


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's order, item, session and refund KPIs without writing any tables."""
    star = open_star(spark, data_dir)
    return sales.kpi_summary(
        star.fact_orders, star.fact_order_items, star.fact_sessions, star.fact_refunds
    )


KPI_SUMMARY_SQL = f"""{ACTIVITY_CTES}
SELECT * FROM (
    SELECT count(*) AS total_orders, sum(price_usd) AS gross_revenue_usd,
           sum(refunded) AS refunds_usd, sum(price_usd - refunded) AS net_revenue_usd,
           avg(price_usd) AS average_order_value_usd,
           sum(refunded) / nullif(sum(price_usd), 0) AS refund_share
    FROM sale
) POSITIONAL JOIN (
    SELECT count(*) AS items_sold, sum(price_usd) AS product_revenue_usd,
           sum(price_usd - cogs_usd) AS product_margin_usd,
           avg(least(paybacks, 1)) AS item_refund_rate
    FROM unit
) POSITIONAL JOIN (
    SELECT count(*) AS total_sessions, count(*) FILTER (bought = 1) AS converted_sessions,
           avg(bought) AS conversion_rate, avg(bounced) AS bounce_rate,
           (SELECT sum(price_usd) FROM sale) / nullif(count(*), 0) AS revenue_per_session_usd
    FROM visit
) POSITIONAL JOIN (
    SELECT count(*) AS refund_events, sum(refund_amount_usd) AS refunds_by_refund_date_usd
    FROM payback
)"""


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly orders and revenue, with growth over the previous month that had orders."""
    return sales.monthly_sales_growth(open_star(spark, data_dir).fact_orders)


MONTHLY_SALES_GROWTH_SQL = f"""{ACTIVITY_CTES}, takings AS (
    SELECT date_trunc('month', day)::DATE AS month_start, count(order_id) AS orders,
           sum(price_usd) AS revenue_usd
    FROM sale GROUP BY ALL
)
SELECT this.*, earlier.revenue_usd AS previous_month_revenue,
       (this.revenue_usd - earlier.revenue_usd) / nullif(earlier.revenue_usd, 0) * 100
           AS revenue_growth_pct
FROM takings this ASOF LEFT JOIN takings earlier ON this.month_start > earlier.month_start"""


def yearly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue, orders and average order value, each with year-over-year growth."""
    return sales.yearly_sales_growth(open_star(spark, data_dir).fact_orders)


YEARLY_SALES_GROWTH_SQL = f"""{ACTIVITY_CTES}, takings AS (
    SELECT year(day)::INT AS order_year, count(*) AS orders, sum(price_usd) AS revenue_usd,
           avg(price_usd) AS average_order_value_usd
    FROM sale GROUP BY ALL
)
SELECT this.*, this.revenue_usd / nullif(earlier.revenue_usd, 0) - 1 AS revenue_growth,
       this.orders / earlier.orders - 1 AS order_growth,
       this.average_order_value_usd / nullif(earlier.average_order_value_usd, 0) - 1
           AS order_value_growth
FROM takings this LEFT JOIN takings earlier ON earlier.order_year = this.order_year - 1"""


def order_seasonality(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2023, 2024)
) -> DataFrame:
    """Aggregate orders by month of year across full years to show the seasonal peak."""
    return sales.order_seasonality(open_star(spark, data_dir).fact_orders, years)


ORDER_SEASONALITY_SQL = f"""{ACTIVITY_CTES}
SELECT month(day)::INT AS month_number, count(*) AS orders, sum(price_usd) AS revenue_usd,
       count(*) / sum(count(*)) OVER () AS order_share
FROM sale WHERE year(day) IN (2023, 2024) GROUP BY month_number"""


def peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month with the highest revenue and the month with the highest refund amount."""
    star = open_star(spark, data_dir)
    return sales.peak_months(star.fact_orders, star.fact_refunds)


PEAK_MONTHS_SQL = f"""{ACTIVITY_CTES}, event AS (
    SELECT 'sales' AS peak_kind, day, price_usd AS amount FROM sale
    UNION ALL SELECT 'refunds', day, refund_amount_usd FROM payback
)
SELECT DISTINCT ON (peak_kind) peak_kind, date_trunc('month', day)::DATE AS month_start,
       sum(amount) AS amount_usd, count(*) AS event_count
FROM event GROUP BY peak_kind, month_start ORDER BY amount_usd DESC, month_start"""


def revenue_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, average order value, and gross and net revenue per device."""
    return sales.revenue_by_device(open_star(spark, data_dir).fact_orders)


REVENUE_BY_DEVICE_SQL = f"""{ACTIVITY_CTES}
SELECT device_type, count(*) AS orders, sum(price_usd) AS gross_revenue_usd,
       sum(price_usd - refunded) AS net_revenue_usd, avg(price_usd) AS average_order_value_usd
FROM sale JOIN website_sessions USING (website_session_id) GROUP BY ALL"""


def basket_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items per order and the share of multi-item orders per month, quarter and year."""
    return sales.basket_trend(open_star(spark, data_dir).fact_orders)


BASKET_TREND_SQL = f"""{ACTIVITY_CTES}
SELECT grain, period_start, count(*) AS orders, sum(items_purchased)::BIGINT AS units,
       count(*) FILTER (items_purchased > 1) AS multi_item_orders,
       avg((items_purchased > 1)::INT) AS multi_item_share, avg(items_purchased) AS items_per_order
FROM {expand_by_period("sale")} GROUP BY ALL"""


def gross_margin_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross margin and gross margin rate per month, quarter and year."""
    return sales.gross_margin_trend(open_star(spark, data_dir).fact_orders)


GROSS_MARGIN_TREND_SQL = f"""{ACTIVITY_CTES}
SELECT grain, period_start, sum(price_usd) AS revenue_usd,
       sum(price_usd - cogs_usd) AS gross_margin_usd,
       sum(price_usd - cogs_usd) / nullif(sum(price_usd), 0) AS gross_margin_rate
FROM {expand_by_period("sale")} GROUP BY ALL"""


def data_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges of orders and refunds, flagging partial first and last periods."""
    star = open_star(spark, data_dir)
    return sales.data_coverage(star.fact_orders, star.fact_refunds)


DATA_COVERAGE_SQL = f"""{ACTIVITY_CTES}, event AS (
    SELECT 'orders' AS fact_name, day FROM sale UNION ALL SELECT 'refunds', day FROM payback
)
SELECT fact_name, grain, min(day) AS first_date, max(day) AS last_date,
       date_trunc(grain, min(day) - 1) = min(period_start) AS first_period_partial,
       date_trunc(grain, max(day) + 1) = max(period_start) AS last_period_partial
FROM {expand_by_period("event")} GROUP BY fact_name, grain"""


def growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose quarterly YoY revenue change into traffic, conversion and order value effects."""
    return sales.growth_drivers(open_star(spark, data_dir).fact_sessions)


GROWTH_DRIVERS_SQL = f"""{ACTIVITY_CTES}, factors AS (
    SELECT date_trunc('quarter', day)::DATE AS quarter_start, count(*) AS s, avg(bought) AS c,
           sum(spent) / sum(bought) AS v, sum(spent) AS revenue
    FROM visit GROUP BY ALL HAVING sum(bought) > 0
)
SELECT this.quarter_start, this.revenue - earlier.revenue AS revenue_change_usd,
       (this.s - earlier.s) * earlier.c * earlier.v AS traffic_effect_usd,
       this.s * (this.c - earlier.c) * earlier.v AS conversion_effect_usd,
       this.s * this.c * (this.v - earlier.v) AS value_effect_usd
FROM factors this
JOIN factors earlier ON earlier.quarter_start + INTERVAL 1 YEAR = this.quarter_start"""
