"""Jobs that publish tables and return a summary read back from them.

If ``target`` is omitted, output goes to a scratch folder kept for the lifetime of the application.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.slicing import Condition
from tillbook.plans import analyses, certification, dashboard, sql, star_schema
from tillbook.queries import (
    baskets,
    customers,
    products,
    quality,
    refunds,
    sales,
    star,
    traffic,
)
from tillbook.queries.sql import ACTIVITY_CTES, union_all_sql
from tillbook.schema import TABLES
from tillbook.sources.scratch import create_scratch_folder
from tillbook.sources.tables import open_tables


def publish_star_schema(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the dimensions and facts, register them as views, and return their control totals."""
    tables = open_tables(spark, data_dir)
    target = target or create_scratch_folder(spark, "star")
    store = star_schema.publish_star(spark, tables, target, database)
    sql.register_views({name: store.read(name) for name in store.names})
    return star_schema.control_totals(star_schema.read_star(store))


_REVENUE = "coalesce(sum(gross_revenue_usd), 0)"
_REFUNDS = "coalesce(sum(refund_amount_usd), 0)"

PUBLISH_STAR_SCHEMA_SQL = union_all_sql(
    f"""SELECT '{name}' AS relation_name, count(*) AS row_count,
               {revenue_expr} AS gross_revenue_usd, {refund_expr} AS refund_amount_usd
        FROM ({query})"""
    for name, query, revenue_expr, refund_expr in [
        ("dim_product", star.DIM_PRODUCT_SQL, "NULL", "NULL"),
        ("dim_user", star.DIM_USER_SQL, "NULL", "NULL"),
        ("dim_date", star.DIM_DATE_SQL, "NULL", "NULL"),
        ("fact_orders", star.FACT_ORDERS_SQL, _REVENUE, _REFUNDS),
        ("fact_order_items", star.FACT_ORDER_ITEMS_SQL, _REVENUE, _REFUNDS),
        ("fact_refunds", star.FACT_REFUNDS_SQL, "NULL", _REFUNDS),
        ("fact_sessions", star.FACT_SESSIONS_SQL, _REVENUE, "NULL"),
        ("fact_pageviews", star.FACT_PAGEVIEWS_SQL, "NULL", "NULL"),
    ]
)


def run_analysis_suite(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the ten standard analyses in one job, and return the row count of each."""
    target = target or create_scratch_folder(spark, "analyses")
    results = analyses.run_analyses(spark, open_tables(spark, data_dir), target)
    return analyses.published_row_counts(results)


RUN_ANALYSIS_SUITE_SQL = union_all_sql(
    f"SELECT '{name}' AS analysis_name, count(*) AS row_count FROM ({query})"
    for name, query in {
        "sales_kpis": sales.SALES_KPIS_SQL,
        "monthly_sales_growth": sales.MONTHLY_SALES_GROWTH_SQL,
        "product_performance": products.PRODUCT_PERFORMANCE_SQL,
        "traffic_conversion": traffic.TRAFFIC_CONVERSION_SQL,
        "landing_page_performance": traffic.LANDING_PAGE_PERFORMANCE_SQL,
        "repeat_vs_new": traffic.REPEAT_VS_NEW_SQL,
        "cross_sell_pairs": baskets.CROSS_SELL_PAIRS_SQL,
        "refunds_by_month": refunds.REFUNDS_BY_MONTH_SQL,
        "top_pages": traffic.TOP_PAGES_SQL,
        "top_users": customers.TOP_USERS_SQL,
    }.items()
)


def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    **slicers: Condition | None,
) -> DataFrame:
    """Refresh the BI model and its four report pages, and return the headline KPIs."""
    source = star_schema.open_star(spark, data_dir)
    target = target or create_scratch_folder(spark, "dashboard")
    return dashboard.refresh_dashboard(spark, source, target, **slicers).read(
        "headline"
    )


REFRESH_DASHBOARD_SQL = sales.KPI_SUMMARY_SQL


def sliced_report_pages(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    date: Condition | None = "calendar_year = 2024",
    product: Condition | None = "product_created_at < '2023-01-01'",
    user: Condition | None = "first_observed_session_at >= '2023-12-01'",
    marketing: Condition | None = "device_type = 'mobile'",
) -> DataFrame:
    """Publish the dashboard reports with four slicers applied, and return the KPIs per page."""
    source = star_schema.open_star(spark, data_dir)
    target = target or create_scratch_folder(spark, "dashboard")
    slicers = {"date": date, "product": product, "user": user, "marketing": marketing}
    return dashboard.refresh_dashboard(spark, source, target, **slicers).read(
        "headline_by_page"
    )


_IN_SLICE = """year(day) = 2024 AND user_id IN (
    SELECT user_id FROM website_sessions GROUP BY user_id HAVING min(created_at) >= '2023-12-01')"""

SLICED_REPORT_PAGES_SQL = f"""{ACTIVITY_CTES}, early AS (
    SELECT product_id, product_name AS label FROM products WHERE year(created_at) < 2023
)
SELECT 'overview' AS page, label, count(*) AS total_orders, sum(price_usd) AS gross_revenue_usd,
       sum(price_usd - refunded) AS net_revenue_usd, avg(price_usd) AS average_order_value_usd
FROM sale JOIN (SELECT website_session_id, device_type AS label FROM website_sessions)
    USING (website_session_id)
WHERE {_IN_SLICE} GROUP BY ROLLUP (label)
UNION ALL BY NAME
SELECT 'product' AS page, label, count(*) AS items_sold, sum(price_usd) AS gross_revenue_usd,
       sum(price_usd - cogs_usd) AS gross_margin_usd, avg((paybacks > 0)::INT) AS return_rate
FROM unit JOIN early USING (product_id) WHERE {_IN_SLICE} GROUP BY ROLLUP (label)
UNION ALL BY NAME
SELECT 'marketing' AS page, label, count(*) AS total_sessions,
       count(*) FILTER (bought = 1) AS converted_sessions, avg(bought) AS conversion_rate,
       avg(bounced) AS bounce_rate
FROM (SELECT *, coalesce(utm_source, 'No UTM') AS label FROM visit)
WHERE device_type = 'mobile' AND {_IN_SLICE} GROUP BY ROLLUP (label)
UNION ALL BY NAME
SELECT 'refund' AS page, label, count(*) AS refund_events,
       sum(refund_amount_usd) AS refund_amount_usd
FROM payback JOIN early USING (product_id) WHERE {_IN_SLICE} GROUP BY ROLLUP (label)"""


def certify_after_failed_gate(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Quarantine failed rows and their dependents, publish the rest, and return counts for both."""
    tables = open_tables(spark, data_dir)
    target = target or create_scratch_folder(spark, "certified")
    return certification.quarantine_summary(
        certification.certify(spark, tables, target, database)
    )


_DEPENDS = {
    "website_pageviews": "website_session_id IN (FROM bad_website_sessions)",
    "shop_orders": "order_id IN (FROM spoilt)",
    "order_items": "order_id IN (FROM spoilt)",
    "order_item_refunds": """order_item_id IN (
        SELECT order_item_id FROM order_items WHERE order_id IN (FROM spoilt))""",
}
_BAD_IDS = ", ".join(
    f"bad_{table.name} AS (SELECT row_id FROM offender WHERE table_name = '{table.name}')"
    for table in TABLES
)

CERTIFY_AFTER_FAILED_GATE_SQL = f"""
WITH offender AS (
    SELECT table_name, row_id FROM ({quality.VALUE_ISSUES_SQL}) WHERE issue <> 'null_token'
    UNION SELECT 'website_pageviews', website_pageview_id FROM ({quality.PAGEVIEW_LINK_ISSUES_SQL})
    UNION SELECT 'shop_orders', order_id FROM ({quality.ORDER_LINK_ISSUES_SQL})
    UNION SELECT 'shop_orders', order_id FROM ({quality.ORDER_ROLLUP_MISMATCHES_SQL})
    UNION SELECT 'order_items', order_item_id FROM ({quality.ITEM_ISSUES_SQL})
    UNION SELECT 'order_item_refunds', order_item_refund_id FROM ({quality.REFUND_LINK_ISSUES_SQL})
), {_BAD_IDS}, spoilt AS (
    SELECT order_id FROM shop_orders
    WHERE order_id IN (FROM bad_shop_orders) OR primary_product_id IN (FROM bad_products)
       OR website_session_id IN (FROM bad_website_sessions)
    UNION SELECT i.order_id FROM order_items i LEFT JOIN order_item_refunds USING (order_item_id)
    WHERE order_item_id IN (FROM bad_order_items) OR product_id IN (FROM bad_products)
       OR order_item_refund_id IN (FROM bad_order_item_refunds)
)
""" + union_all_sql(
    f"""SELECT '{table.name}' AS table_name, count(*) FILTER (offends) AS offending_rows,
               count(*) FILTER (goes AND NOT offends) AS dependent_rows,
               count(*) FILTER (NOT goes) AS kept_rows,
               coalesce(sum(usd) FILTER (NOT goes), {default_amount}) AS kept_amount_usd,
               coalesce(sum(usd) FILTER (goes), {default_amount}) AS set_aside_amount_usd
        FROM (SELECT {table.key} IN (FROM bad_{table.name}) AS offends,
                     {table.key} IN (FROM bad_{table.name})
                         OR {_DEPENDS.get(table.name, "false")} AS goes,
                     {table.control_amount or "NULL"}::DECIMAL(12, 2) AS usd
              FROM {table.name})"""
    for table in TABLES
    for default_amount in ["0" if table.control_amount else "NULL"]
)
