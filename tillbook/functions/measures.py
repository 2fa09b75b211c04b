"""Business measures, each defined once as an expression over additive totals.

See :mod:`tillbook.operators.totals` for the totals. On empty input, counts are 0 while sums and
rates are null. Rates are fractions between 0 and 1.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col

from tillbook.functions.arithmetic import cast_money, zero_if_null, ratio


def total_orders() -> Column:
    """Return the number of orders."""
    return zero_if_null("orders").alias("total_orders")


def gross_revenue() -> Column:
    """Return order revenue before refunds."""
    return cast_money("order_revenue_usd").alias("gross_revenue_usd")


def net_revenue() -> Column:
    """Return order revenue minus all refunds on those orders, regardless of refund date."""
    return cast_money(col("order_revenue_usd") - col("order_refunds_usd")).alias(
        "net_revenue_usd"
    )


def average_order_value() -> Column:
    """Return revenue per order, before refunds."""
    return ratio("order_revenue_usd", "orders").alias("average_order_value_usd")


def gross_margin() -> Column:
    """Return order revenue minus the cost of goods sold."""
    return cast_money(col("order_revenue_usd") - col("order_cost_usd")).alias(
        "gross_margin_usd"
    )


def margin_after_refunds() -> Column:
    """Return net revenue minus cost of goods sold. Marketing and operating costs are unknown."""
    return cast_money(net_revenue() - col("order_cost_usd")).alias(
        "margin_after_refunds_usd"
    )


def refunds_by_sale_date() -> Column:
    """Return the refund amount by sale date. Never add this to :func:`refunds_by_refund_date`."""
    return cast_money("order_refunds_usd").alias("refunds_usd")


def refund_share() -> Column:
    """Return the fraction of order revenue that was refunded."""
    return ratio("order_refunds_usd", "order_revenue_usd").alias("refund_share")


def total_sessions() -> Column:
    """Return the number of sessions."""
    return zero_if_null("sessions").alias("total_sessions")


def converted_sessions() -> Column:
    """Return the number of sessions with at least one order."""
    return zero_if_null("converted_sessions").alias("converted_sessions")


def conversion_rate() -> Column:
    """Return the fraction of sessions with an order; a session with several orders counts once."""
    return ratio("converted_sessions", "sessions").alias("conversion_rate")


def bounce_rate() -> Column:
    """Return single-pageview sessions divided by sessions with at least one pageview."""
    return ratio("bounced_sessions", "viewed_sessions").alias("bounce_rate")


def session_revenue() -> Column:
    """Return order revenue before refunds, attributed to the session date."""
    return cast_money("session_revenue_usd").alias("gross_revenue_usd")


def revenue_per_session() -> Column:
    """Return gross revenue per session, including sessions without an order."""
    return ratio("session_revenue_usd", "sessions").alias("revenue_per_session_usd")


def items_sold() -> Column:
    """Return the number of items sold. Each order item is one unit."""
    return zero_if_null("items_sold").alias("items_sold")


def product_gross_revenue() -> Column:
    """Return item revenue before refunds, the only revenue that can be grouped by product."""
    return cast_money("item_revenue_usd").alias("product_gross_revenue_usd")


def product_margin() -> Column:
    """Return item revenue minus item costs."""
    return cast_money(col("item_revenue_usd") - col("item_cost_usd")).alias(
        "product_margin_usd"
    )


def item_refund_rate() -> Column:
    """Return the fraction of sold items with any refund, by item count rather than amount."""
    return ratio("refunded_items", "items_sold").alias("item_refund_rate")


def refund_events() -> Column:
    """Return the number of refunds by refund date."""
    return zero_if_null("refund_events").alias("refund_events")


def refunds_by_refund_date() -> Column:
    """Return the refund amount by refund date."""
    return cast_money("refunds_paid_usd").alias("refunds_by_refund_date_usd")


def key_measures() -> list[Column]:
    """Return the ten measures reported for every slice of the star schema."""
    return [
        total_orders(),
        gross_revenue(),
        net_revenue(),
        average_order_value(),
        total_sessions(),
        converted_sessions(),
        conversion_rate(),
        bounce_rate(),
        product_gross_revenue(),
        refunds_by_refund_date(),
    ]


def page_measures() -> list[Column]:
    """Return the key measures plus those used by the dashboard's product and refund pages."""
    return [
        *key_measures(),
        items_sold(),
        product_margin(),
        item_refund_rate(),
        refund_events(),
    ]
