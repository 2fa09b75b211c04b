"""Common table expressions (CTEs) shared by the DuckDB SQL queries."""

from collections.abc import Iterable

from tillbook.schema import TABLES, TABLES_BY_NAME, Field, FieldKind, Table

# Base CTEs: `sale` has orders with a matching session, `unit` has items with a matching order,
# `payback` has refunds whose own item and order keys both match, and `visit` has all sessions.
ACTIVITY_CTES = """
WITH sale AS (
    SELECT o.*, o.created_at::DATE AS day,
           (SELECT coalesce(sum(r.refund_amount_usd), 0) FROM order_item_refunds r
            WHERE r.order_id = o.order_id) AS refunded
    FROM shop_orders o SEMI JOIN website_sessions USING (website_session_id)
), unit AS (
    SELECT i.*, o.user_id, o.created_at::DATE AS day,
           (SELECT coalesce(sum(r.refund_amount_usd), 0) FROM order_item_refunds r
            WHERE r.order_item_id = i.order_item_id) AS refunded,
           (SELECT count(*) FROM order_item_refunds r
            WHERE r.order_item_id = i.order_item_id) AS paybacks
    FROM order_items i JOIN shop_orders o USING (order_id)
), named_unit AS (
    SELECT unit.*, product_name FROM unit JOIN products USING (product_id)
), payback AS (
    SELECT r.*, r.created_at::DATE AS day, i.product_id, o.user_id, o.created_at::DATE AS sale_day
    FROM order_item_refunds r, order_items i, shop_orders o
    WHERE r.order_item_id = i.order_item_id AND r.order_id = o.order_id
), counted_visit AS (
    SELECT s.*, s.created_at::DATE AS day,
           (SELECT count(*) FROM website_pageviews v
            WHERE v.website_session_id = s.website_session_id) AS pages,
           (SELECT v.pageview_url FROM website_pageviews v
            WHERE v.website_session_id = s.website_session_id
            ORDER BY v.website_pageview_id LIMIT 1) AS landing_page,
           (SELECT count(*) FROM shop_orders o
            WHERE o.website_session_id = s.website_session_id) AS purchases,
           (SELECT coalesce(sum(o.price_usd), 0) FROM shop_orders o
            WHERE o.website_session_id = s.website_session_id) AS spent
    FROM website_sessions s
), visit AS (
    SELECT *, (purchases > 0)::INT AS bought, if(pages > 0, (pages = 1)::INT, NULL) AS bounced
    FROM counted_visit
)"""

# Extends a WITH clause with a date spine from the first to the last activity date.
CALENDAR_CTES = """, moment AS (
    SELECT created_at FROM website_sessions UNION ALL SELECT created_at FROM website_pageviews
    UNION ALL SELECT created_at FROM shop_orders UNION ALL SELECT created_at FROM order_item_refunds
), calendar AS (
    SELECT unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE,
                                  INTERVAL 1 DAY))::DATE AS day
    FROM moment
)"""


def expand_by_period(relation: str, grains: str = "'month', 'quarter', 'year'") -> str:
    """Build a subquery that repeats each row per grain and derives ``period_start`` from ``day``."""
    return f"""(
    SELECT *, date_trunc(grain, day)::DATE AS period_start
    FROM (SELECT *, unnest([{grains}]) AS grain FROM {relation})
)"""


# SQL parsing template per field kind; {raw} is the raw string and {value} is the trimmed string.
_FIELD_FORMATS = {
    FieldKind.ID: "CASE WHEN {value} SIMILAR TO '[-+]?[0-9]+' THEN try_cast({value} AS BIGINT) END",
    FieldKind.QUANTITY: "CASE WHEN {value} SIMILAR TO '[-+]?[0-9]+' THEN try_cast({value} AS INT) END",
    FieldKind.AMOUNT: """CASE WHEN {value} SIMILAR TO '[-+]?[0-9]*[.]?[0-9]*'
        AND regexp_matches({value}, '[0-9]')
        THEN try_cast(round(try_cast(regexp_extract({value}, '^[^.]*[.]?.?.?.?')
                                     AS DECIMAL(38, 3)), 2) AS DECIMAL(12, 2)) END""",
    FieldKind.TIME: r"""CASE WHEN {value} SIMILAR TO '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d([.]\d+)?'
        AND {value} >= '0001' AND {value} < '9999-12-31 23:59:59.5'
        THEN try_strptime({value}[:19], '%Y-%m-%d %H:%M:%S')
             + to_seconds(({value}[20:] >= '.5')::INT) END""",
    FieldKind.FLAG: """CASE lower({value}) WHEN '1' THEN true WHEN 'true' THEN true
        WHEN '0' THEN false WHEN 'false' THEN false END""",
    FieldKind.TEXT: "nullif({raw}, '')",
    FieldKind.MARKETING: r"CASE WHEN lower(rtrim({raw}, ' ')) NOT IN ('null', '\n', '') THEN {raw} END",
}
_RANGES = {FieldKind.QUANTITY: "> 0", FieldKind.AMOUNT: ">= 0"}


def _build_typed_cte(table: Table) -> str:
    select_exprs, rules = [], []
    for field in table.fields:
        raw_col = f"raw.{field.name}"
        parse_expr = _FIELD_FORMATS[field.kind].format(
            raw=raw_col, value=f"trim({raw_col}, ' ')"
        )
        select_exprs.append(f"{parse_expr} AS {field.name}")
        if field.is_required:
            rules.append(f"{field.name} IS NOT NULL")
        if field.kind in _RANGES:
            rules.append(f"{field.name} {_RANGES[field.kind]}")
        if field.max_length:
            rules.append(f"coalesce(length({field.name}), 0) <= {field.max_length}")
    return f"""typed_{table.name} AS (
    SELECT *, {" AND ".join(rules)} AS is_valid
    FROM (SELECT raw, export_name, {", ".join(select_exprs)} FROM raw_{table.name} raw)
)"""


def has_parent(field: Field, stage: str) -> str:
    """Build a predicate that checks ``child`` has a same-export parent in ``<stage>_<table>``."""
    return f"""EXISTS (FROM {stage}_{field.parent} parent
        WHERE parent.export_name = child.export_name
          AND parent.{TABLES_BY_NAME[field.parent].key} = child.{field.name})"""


def union_all_sql(statements: Iterable[str]) -> str:
    """Combine SQL statements with UNION ALL."""
    return "\nUNION ALL ".join(statements)


# Defines ``typed_<table>`` per raw table (original row in ``raw``) and ``delivery`` (export names).
TYPED_CTES = f"""
WITH {", ".join(map(_build_typed_cte, TABLES))}, delivery AS (
    SELECT DISTINCT export_name
    FROM ({union_all_sql(f"SELECT export_name FROM raw_{table.name}" for table in TABLES)})
)"""
