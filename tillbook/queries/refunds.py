"""Refund metrics by refund date and by sale date."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import refunds
from tillbook.plans.star_schema import open_star
from tillbook.queries.sql import ACTIVITY_CTES, expand_by_period

_REFUND_RATE = """count(*) AS items_sold, count(*) FILTER (paybacks > 0) AS refunded_items,
       avg(least(paybacks, 1)) AS refund_rate"""


def refunds_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refund counts, refunded order counts and amounts per refund month."""
    return refunds.refunds_by_month(open_star(spark, data_dir).fact_refunds)


REFUNDS_BY_MONTH_SQL = f"""{ACTIVITY_CTES}
SELECT strftime(day, '%Y-%m') AS refund_month, count(day) AS refund_events,
       list_unique(list(order_id))::BIGINT AS refunded_orders, sum(refund_amount_usd) AS refunds_usd
FROM payback GROUP BY ALL"""


def refund_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate refunds by weeks since the sale to show when a period's refund rate is final."""
    return refunds.refund_delays(open_star(spark, data_dir).fact_refunds)


REFUND_DELAYS_SQL = f"""{ACTIVITY_CTES}, delay AS (
    SELECT floor((day - sale_day) / 7)::INT AS weeks_since_sale, refund_amount_usd,
           cume_dist() OVER (ORDER BY weeks_since_sale) AS cumulative_share
    FROM payback
)
SELECT weeks_since_sale, count(*) AS refund_events, sum(refund_amount_usd) AS refunds_usd,
       cumulative_share
FROM delay GROUP BY ALL"""


def product_refund_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refund counts and amounts per product and refund month."""
    star = open_star(spark, data_dir)
    return refunds.product_refund_trend(star.fact_refunds, star.dim_product)


PRODUCT_REFUND_TREND_SQL = f"""{ACTIVITY_CTES}
SELECT product_name, date_trunc('month', day)::DATE AS month_start, count(*) AS refund_events,
       sum(refund_amount_usd) AS refund_amount_usd
FROM payback JOIN products USING (product_id) GROUP BY ALL"""


def product_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's item refund rate and share of the total refund amount."""
    star = open_star(spark, data_dir)
    return refunds.product_refund_rates(star.fact_order_items, star.dim_product)


PRODUCT_REFUND_RATES_SQL = f"""{ACTIVITY_CTES}
SELECT product_name, {_REFUND_RATE}, sum(refunded) AS refund_amount_usd,
       sum(refunded) / nullif(sum(sum(refunded)) OVER (), 0) AS refund_share
FROM named_unit GROUP BY product_name"""


def refund_rate_by_sale_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's refund rate by month, quarter and year of sale."""
    star = open_star(spark, data_dir)
    return refunds.refund_rate_by_sale_period(star.fact_order_items, star.dim_product)


REFUND_RATE_BY_SALE_PERIOD_SQL = f"""{ACTIVITY_CTES}
SELECT product_name, grain, period_start, {_REFUND_RATE}
FROM {expand_by_period("named_unit")} GROUP BY ALL"""


def refund_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale months where a product's refund rate is at least twice its rate in other months."""
    star = open_star(spark, data_dir)
    return refunds.refund_spikes(star.fact_order_items, star.dim_product)


REFUND_SPIKES_SQL = f"""{ACTIVITY_CTES}, sold AS (
    SELECT product_name, date_trunc('month', day)::DATE AS month_start, {_REFUND_RATE}
    FROM named_unit GROUP BY ALL
)
SELECT this.*, sum(other.refunded_items) / sum(other.items_sold) AS baseline_rate
FROM sold this
JOIN sold other ON other.product_name = this.product_name AND other.month_start <> this.month_start
GROUP BY this.product_name, this.month_start, this.items_sold, this.refunded_items, this.refund_rate
HAVING this.refunded_items >= 3
   AND this.refunded_items * sum(other.items_sold)
       >= 2 * this.items_sold * sum(other.refunded_items)"""
