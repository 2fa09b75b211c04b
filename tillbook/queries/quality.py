"""Data quality checks for the loaded tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import quality
from tillbook.operators.quality import Check
from tillbook.plans.sql import run_sql
from tillbook.queries.sql import union_all_sql
from tillbook.schema import TABLES
from tillbook.sources.tables import open_tables


def order_link_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that lack a session or product, predate their session, or mismatch its user."""
    tables = open_tables(spark, data_dir)
    return quality.order_integrity_issues(
        tables.orders, tables.sessions, tables.products
    )


ORDER_LINK_ISSUES_SQL = """
SELECT * FROM (
    SELECT order_id,
           website_session_id NOT IN (SELECT website_session_id FROM website_sessions)
               AS missing_session,
           primary_product_id NOT IN (SELECT product_id FROM products) AS missing_product,
           EXISTS (FROM website_sessions s WHERE s.website_session_id = o.website_session_id
                   AND s.user_id <> o.user_id) AS user_mismatch,
           EXISTS (FROM website_sessions s WHERE s.website_session_id = o.website_session_id
                   AND s.created_at > o.created_at) AS before_session
    FROM shop_orders o
) WHERE missing_session OR missing_product OR user_mismatch OR before_session"""


def item_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with a missing order or product, or with refunds exceeding their price."""
    tables = open_tables(spark, data_dir)
    return quality.item_issues(
        tables.items, tables.orders, tables.products, tables.refunds
    )


ITEM_ISSUES_SQL = """
SELECT *, (refunded_usd > price_usd) IS TRUE AS over_refunded FROM (
    SELECT order_item_id, price_usd,
           (SELECT sum(refund_amount_usd) FROM order_item_refunds r
            WHERE r.order_item_id = i.order_item_id) AS refunded_usd,
           order_id NOT IN (SELECT order_id FROM shop_orders) AS missing_order,
           product_id NOT IN (SELECT product_id FROM products) AS missing_product
    FROM order_items i
) WHERE missing_order OR missing_product OR over_refunded"""


def pageview_link_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pageviews that have no matching session or predate their session."""
    tables = open_tables(spark, data_dir)
    return quality.pageview_integrity_issues(tables.pageviews, tables.sessions)


PAGEVIEW_LINK_ISSUES_SQL = """
SELECT website_pageview_id, website_session_id, 'before_session' AS issue,
       (epoch_us(s.created_at) - epoch_us(v.created_at)) // 1000000 AS seconds_early
FROM website_pageviews v JOIN website_sessions s USING (website_session_id)
WHERE s.created_at > v.created_at
UNION ALL
SELECT website_pageview_id, website_session_id, 'missing_session', NULL
FROM website_pageviews ANTI JOIN website_sessions USING (website_session_id)"""


def refund_link_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refunds that lack an item or order, predate their item, or mismatch its order ID."""
    tables = open_tables(spark, data_dir)
    return quality.refund_integrity_issues(tables.refunds, tables.items, tables.orders)


REFUND_LINK_ISSUES_SQL = """
SELECT * FROM (
    SELECT order_item_refund_id,
           order_item_id NOT IN (SELECT order_item_id FROM order_items) AS missing_item,
           order_id NOT IN (SELECT order_id FROM shop_orders) AS missing_order,
           EXISTS (FROM order_items i WHERE i.order_item_id = r.order_item_id
                   AND i.order_id <> r.order_id) AS order_mismatch,
           EXISTS (FROM order_items i WHERE i.order_item_id = r.order_item_id
                   AND i.created_at > r.created_at) AS before_item
    FROM order_item_refunds r
) WHERE missing_item OR missing_order OR order_mismatch OR before_item"""


def order_rollup_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that do not reconcile with their items on count, price, cost or primary item."""
    tables = open_tables(spark, data_dir)
    return quality.order_rollup_mismatches(tables.orders, tables.items)


ORDER_ROLLUP_MISMATCHES_SQL = """
SELECT * FROM (
    SELECT order_id, count(i.order_item_id) AS item_count,
           count(*) FILTER (is_primary_item) AS primary_count,
           any_value(items_purchased) - item_count AS count_gap,
           any_value(o.price_usd) - coalesce(sum(i.price_usd), 0) AS price_gap_usd,
           any_value(o.cogs_usd) - coalesce(sum(i.cogs_usd), 0) AS cogs_gap_usd,
           (max(product_id) FILTER (is_primary_item) <> any_value(primary_product_id)) IS TRUE
               AS wrong_primary
    FROM shop_orders o LEFT JOIN order_items i USING (order_id) GROUP BY order_id
) WHERE (primary_count, count_gap, price_gap_usd, cogs_gap_usd) <> (1, 0, 0, 0) OR wrong_primary"""


def value_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with negative amounts, invalid quantities, null placeholders or blank text."""
    return quality.value_issues(open_tables(spark, data_dir))


VALUE_ISSUES_SQL = r"""
SELECT 'shop_orders' AS table_name, order_id AS row_id, 'bad_amount' AS issue
FROM shop_orders WHERE least(price_usd, cogs_usd) < 0 OR items_purchased < 1
UNION SELECT 'order_items', order_item_id, 'bad_amount'
FROM order_items WHERE least(price_usd, cogs_usd) < 0
UNION SELECT 'order_item_refunds', order_item_refund_id, 'bad_amount'
FROM order_item_refunds WHERE sign(refund_amount_usd) = -1
UNION SELECT 'website_sessions', website_session_id, 'null_token'
FROM (SELECT *, unnest([utm_source, utm_campaign, utm_content, http_referer]) AS tag
      FROM website_sessions)
WHERE lower(rtrim(tag, ' ')) IN ('null', '\n', '')
UNION SELECT 'website_sessions', website_session_id, 'blank_text'
FROM website_sessions WHERE device_type SIMILAR TO ' *'
UNION SELECT 'website_pageviews', website_pageview_id, 'blank_text'
FROM website_pageviews WHERE pageview_url SIMILAR TO ' *'
UNION SELECT 'products', product_id, 'blank_text'
FROM products WHERE product_name SIMILAR TO ' *'"""


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issue count and PASS/FAIL status of the ten data quality checks, worst first.

    This only builds the report. :func:`tillbook.plans.gate.run_quality_gate` and the ``check``
    command emit it and then fail the run if a check fails.
    """
    return quality.quality_report(open_tables(spark, data_dir))


_OFFENDERS = {
    Check.ORDER_LINKS: (
        ORDER_LINK_ISSUES_SQL,
        "missing_session OR missing_product OR user_mismatch",
    ),
    Check.ORDER_BEFORE_SESSION: (ORDER_LINK_ISSUES_SQL, "before_session"),
    Check.ITEM_LINKS: (ITEM_ISSUES_SQL, "missing_order OR missing_product"),
    Check.OVER_REFUND: (ITEM_ISSUES_SQL, "over_refunded"),
    Check.PAGEVIEW_LINKS: (PAGEVIEW_LINK_ISSUES_SQL, "true"),
    Check.REFUND_LINKS: (REFUND_LINK_ISSUES_SQL, "true"),
    Check.ORDER_ROLLUP: (ORDER_ROLLUP_MISMATCHES_SQL, "true"),
    Check.NEGATIVE_AMOUNTS: (VALUE_ISSUES_SQL, "issue = 'bad_amount'"),
    Check.NULL_TOKENS: (VALUE_ISSUES_SQL, "issue = 'null_token'"),
    Check.BLANK_TEXT: (VALUE_ISSUES_SQL, "issue = 'blank_text'"),
}

QUALITY_GATE_SQL = union_all_sql(
    f"""SELECT '{check.value}' AS check_name, count(*) AS issue_count,
               if(count(*) > 0, 'FAIL', 'PASS') AS status
        FROM ({query}) WHERE {condition}"""
    for check, (query, condition) in _OFFENDERS.items()
)


# Spark SQL over the registered views. Each base table is unioned with its fact table, not joined.
_FACT_AUDIT = """
SELECT table_name, trunc(CAST(created_at AS DATE), 'month') AS month_start,
       count(base_usd) AS base_rows, CAST(sum(base_usd) AS DEC(38, 2)) AS base_amount_usd,
       count(fact_usd) AS fact_rows,
       CAST(coalesce(sum(fact_usd), 0) AS DEC(38, 2)) AS fact_amount_usd,
       count(base_usd) - count(fact_usd) AS dropped_rows,
       CAST(sum(base_usd) - coalesce(sum(fact_usd), 0) AS DEC(38, 2)) AS dropped_amount_usd
FROM (
    SELECT 'shop_orders' AS table_name, created_at, price_usd AS base_usd, NULL AS fact_usd
    FROM shop_orders
    UNION ALL SELECT 'shop_orders', created_at, NULL, gross_revenue_usd FROM fact_orders
    UNION ALL SELECT 'order_items', created_at, price_usd, NULL FROM order_items
    UNION ALL SELECT 'order_items', created_at, NULL, gross_revenue_usd FROM fact_order_items
    UNION ALL
    SELECT 'order_item_refunds', created_at, refund_amount_usd, NULL FROM order_item_refunds
    UNION ALL SELECT 'order_item_refunds', created_at, NULL, refund_amount_usd FROM fact_refunds
)
GROUP BY ALL"""


def sql_fact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile base and fact tables in Spark SQL, reporting dropped rows and amounts per month."""
    return run_sql(spark, data_dir, _FACT_AUDIT)


SQL_FACT_AUDIT_SQL = """
WITH loaded AS (
    SELECT 'shop_orders' AS table_name, created_at, price_usd AS usd,
           website_session_id IN (SELECT website_session_id FROM website_sessions) AS counts
    FROM shop_orders
    UNION ALL
    SELECT 'order_items', created_at, price_usd, order_id IN (SELECT order_id FROM shop_orders)
    FROM order_items
    UNION ALL
    SELECT 'order_item_refunds', created_at, refund_amount_usd,
           order_id IN (SELECT order_id FROM shop_orders)
               AND order_item_id IN (SELECT order_item_id FROM order_items)
    FROM order_item_refunds
)
SELECT table_name, date_trunc('month', created_at)::DATE AS month_start, count(*) AS base_rows,
       sum(usd) AS base_amount_usd, count(*) FILTER (counts) AS fact_rows,
       sum(if(counts, usd, 0)) AS fact_amount_usd, count(*) FILTER (NOT counts) AS dropped_rows,
       sum(if(counts, 0, usd)) AS dropped_amount_usd
FROM loaded GROUP BY ALL"""


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, latest timestamp and total amount for each loaded table."""
    return quality.table_totals(open_tables(spark, data_dir))


TABLE_ROW_COUNTS_SQL = union_all_sql(
    f"""SELECT '{table.name}' AS table_name, count(*) AS row_count,
               max(created_at) AS last_created_at,
               sum({table.control_amount or "NULL"}::DECIMAL(12, 2)) AS amount_usd
        FROM {table.name}""" for table in TABLES
)


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and three independent control totals to reconcile a load to its source."""
    return quality.snapshot_reconciliation(open_tables(spark, data_dir))


SNAPSHOT_RECONCILIATION_SQL = f"""
SELECT n['products'] AS product_rows, n['website_sessions'] AS session_rows,
       n['website_pageviews'] AS pageview_rows, n['shop_orders'] AS order_rows,
       n['order_items'] AS item_rows, n['order_item_refunds'] AS refund_rows,
       usd['shop_orders'] AS order_revenue_usd, usd['order_items'] AS item_revenue_usd,
       usd['order_item_refunds'] AS refunded_usd
FROM (SELECT map(list(table_name), list(row_count)) AS n,
             map(list(table_name), list(amount_usd)) AS usd
      FROM ({TABLE_ROW_COUNTS_SQL}))"""
