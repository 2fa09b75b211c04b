"""Product sales metrics from order items. Products with the same name are aggregated together."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import prices, products
from tillbook.plans.star_schema import open_star
from tillbook.queries.sql import ACTIVITY_CTES


def product_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall items sold, item revenue, gross margin and refund rate."""
    return products.product_kpis(open_star(spark, data_dir).fact_order_items)


PRODUCT_KPIS_SQL = f"""{ACTIVITY_CTES}
SELECT count(*) AS items_sold, sum(price_usd) AS revenue_usd,
       sum(price_usd - cogs_usd) AS gross_margin_usd,
       gross_margin_usd / nullif(revenue_usd, 0) AS gross_margin_rate,
       avg(least(paybacks, 1)) AS item_refund_rate
FROM unit"""


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, orders, revenue, margin and refund rate per product."""
    star = open_star(spark, data_dir)
    return products.product_performance(star.fact_order_items, star.dim_product)


PRODUCT_PERFORMANCE_SQL = f"""{ACTIVITY_CTES}
SELECT product_name, count(order_item_id) AS units, list_unique(list(order_id))::BIGINT AS orders,
       sum(price_usd) AS gross_revenue_usd, sum(price_usd - refunded) AS net_revenue_usd,
       sum(price_usd - refunded - cogs_usd) AS margin_after_refunds_usd,
       avg(if(paybacks > 0, 100, 0)) AS refunded_item_pct
FROM named_unit GROUP BY ALL"""


def product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue, with revenue share, margin and the share sold as add-ons."""
    star = open_star(spark, data_dir)
    return products.product_mix(star.fact_order_items, star.dim_product)


PRODUCT_MIX_SQL = f"""{ACTIVITY_CTES}
SELECT product_name, count(*) AS items_sold, sum(price_usd) AS revenue_usd,
       revenue_usd / nullif(sum(revenue_usd) OVER (), 0) AS revenue_share,
       (rank() OVER (ORDER BY revenue_usd DESC))::INT AS revenue_rank,
       sum(price_usd - cogs_usd) / nullif(revenue_usd, 0) AS gross_margin_rate,
       avg((NOT is_primary_item)::INT) AS add_on_share
FROM named_unit GROUP BY product_name"""


def product_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and item revenue per product and sale month."""
    star = open_star(spark, data_dir)
    return products.product_revenue_trend(star.fact_order_items, star.dim_product)


PRODUCT_REVENUE_TREND_SQL = f"""{ACTIVITY_CTES}
SELECT product_name, date_trunc('month', day)::DATE AS month_start, count(*) AS items_sold,
       sum(price_usd) AS revenue_usd
FROM named_unit GROUP BY ALL"""


def item_type_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per product and item type (primary or add-on)."""
    star = open_star(spark, data_dir)
    return products.item_type_split(star.fact_order_items, star.dim_product)


ITEM_TYPE_SPLIT_SQL = f"""{ACTIVITY_CTES}
SELECT product_name, CASE WHEN is_primary_item THEN 'Primary' ELSE 'Add-on' END AS item_type,
       count(*) AS units, sum(price_usd) AS revenue_usd,
       units / sum(units) OVER (PARTITION BY product_name) AS unit_share
FROM named_unit GROUP BY product_name, item_type"""


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's periods at one monthly modal price, with price and demand changes."""
    return prices.price_periods(open_star(spark, data_dir).fact_order_items)


PRICE_PERIODS_SQL = f"""{ACTIVITY_CTES}, usual AS (
    SELECT product_id, date_trunc('month', day)::DATE AS sold_in, price_usd,
           sum(count(*)) OVER (PARTITION BY product_id, sold_in) AS sold
    FROM unit GROUP BY product_id, sold_in, price_usd
    QUALIFY row_number() OVER (PARTITION BY product_id, sold_in ORDER BY -count(*), price_usd) = 1
), island AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sold_in)
              - row_number() OVER (PARTITION BY product_id, price_usd ORDER BY sold_in) AS others
    FROM usual
), run AS (
    SELECT product_id, price_usd, min(sold_in) AS first_month, max(sold_in) AS last_month,
           sum(sold) AS units, units / (date_diff('month', first_month, last_month) + 1) AS pace
    FROM island GROUP BY product_id, price_usd, others
)
SELECT product_id, row_number() OVER in_order AS period, price_usd AS usual_price_usd, first_month,
       last_month, units, pace AS units_per_month,
       price_usd::DOUBLE / nullif(lag(price_usd) OVER in_order, 0) - 1 AS price_change,
       pace / lag(pace) OVER in_order - 1 AS demand_change
FROM run WINDOW in_order AS (PARTITION BY product_id ORDER BY first_month)"""
