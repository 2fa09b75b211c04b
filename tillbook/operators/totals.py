"""Additive totals for the order, item, refund and session facts, at any grain.

Totals can be rolled up to any coarser grain, so each fact is aggregated once and rates are computed
last, from each row's totals. Spark prunes the totals that a report does not select, along with any
joins needed only for them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillbook.functions.dates import explode_periods

ORDER_TOTALS = {
    "orders": "count(*)",
    "units": "sum(items_purchased)",
    "multi_item_orders": "count_if(items_purchased > 1)",
    "order_revenue_usd": "sum(gross_revenue_usd)",
    "order_refunds_usd": "sum(refund_amount_usd)",
    "order_cost_usd": "sum(cogs_usd)",
}
ITEM_TOTALS = {
    "items_sold": "count(*)",
    "add_on_items": "count_if(NOT is_primary_item)",
    "refunded_items": "count_if(is_refunded = 1)",
    "item_revenue_usd": "sum(gross_revenue_usd)",
    "item_refunds_usd": "sum(refund_amount_usd)",
    "item_cost_usd": "sum(cogs_usd)",
}
REFUND_TOTALS = {
    "refund_events": "count(*)",
    "refunds_paid_usd": "sum(refund_amount_usd)",
}
SESSION_TOTALS = {
    "sessions": "count(*)",
    "converted_sessions": "count_if(is_converted = 1)",
    "viewed_sessions": "count_if(pageview_count > 0)",
    "bounced_sessions": "count_if(is_bounce = 1)",
    "session_orders": "sum(order_count)",
    "session_revenue_usd": "sum(gross_revenue_usd)",
}
_ALL_TOTALS = ORDER_TOTALS | ITEM_TOTALS | REFUND_TOTALS | SESSION_TOTALS


def _aggregate_totals(
    fact: DataFrame, by: Sequence[Column | str], agg_exprs: dict[str, str]
) -> DataFrame:
    return fact.groupBy(*by).agg(
        *[expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()]
    )


def order_totals(fact_orders: DataFrame, *by: Column | str) -> DataFrame:
    """Compute :data:`ORDER_TOTALS` per group."""
    return _aggregate_totals(fact_orders, by, ORDER_TOTALS)


def item_totals(fact_order_items: DataFrame, *by: Column | str) -> DataFrame:
    """Compute :data:`ITEM_TOTALS` per group."""
    return _aggregate_totals(fact_order_items, by, ITEM_TOTALS)


def refund_totals(fact_refunds: DataFrame, *by: Column | str) -> DataFrame:
    """Compute :data:`REFUND_TOTALS` per group."""
    return _aggregate_totals(fact_refunds, by, REFUND_TOTALS)


def session_totals(fact_sessions: DataFrame, *by: Column | str) -> DataFrame:
    """Compute :data:`SESSION_TOTALS` per group."""
    return _aggregate_totals(fact_sessions, by, SESSION_TOTALS)


def sum_columns(totals: DataFrame) -> list[Column]:
    """Return a sum expression for each additive column in ``totals``, preserving its name."""
    return [
        expr(f"sum({name}) AS {name}") for name in totals.columns if name in _ALL_TOTALS
    ]


def roll_up(totals: DataFrame, *by: Column | str) -> DataFrame:
    """Roll up totals to a coarser grain."""
    return totals.groupBy(*by).agg(*sum_columns(totals))


def roll_up_by_period(
    totals: DataFrame, date_column: str, grains: Sequence[str], *by: str
) -> DataFrame:
    """Roll up daily totals to one row per group, ``grain`` and ``period_start``."""
    return roll_up(
        totals.select("*", explode_periods(date_column, grains)),
        *by,
        "grain",
        "period_start",
    )


def with_product_name(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_name``, dropping rows with no matching ``product_id``."""
    return df.join(products.select("product_id", "product_name"), "product_id")


def roll_up_by_product_name(
    totals: DataFrame, products: DataFrame, *by: Column | str
) -> DataFrame:
    """Roll up totals from ``product_id`` to product name, merging products that share a name.

    Joining pre-aggregated totals instead of items avoids join skew from best-selling products.
    """
    return roll_up(with_product_name(totals, products), "product_name", *by)
