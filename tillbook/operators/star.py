"""The star schema: three dimensions and five facts built from the six loaded tables.

Child tables are always aggregated by parent key before the join. This preserves the parent's grain,
and partial aggregation reduces a session with millions of pageviews to one row per task before any
shuffle.
"""

from collections.abc import Mapping
from copy import copy
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from tillbook.frames import union_all
from tillbook.functions.arithmetic import cast_money, zero_if_null
from tillbook.functions.dates import (
    calendar_attributes,
    to_calendar_date,
    explode_date_range,
)
from tillbook.sources.tables import Tables

DIMENSIONS = ("dim_product", "dim_user", "dim_date")
FACTS = (
    "fact_orders",
    "fact_order_items",
    "fact_refunds",
    "fact_sessions",
    "fact_pageviews",
)
RELATIONS = DIMENSIONS + FACTS

# Each fact table's join key to the date dimension.
DATE_KEYS = {
    "fact_orders": "order_date",
    "fact_order_items": "order_date",
    "fact_refunds": "refund_date",
    "fact_sessions": "session_date",
    "fact_pageviews": "pageview_date",
}

# Columns that an order inherits from the session in which it was placed.
ORDER_SESSION_COLUMNS = (
    "device_type",
    "utm_source",
    "utm_campaign",
    "utm_content",
    "http_referer",
    "is_repeat_session",
)


def dim_product(products: DataFrame) -> DataFrame:
    """Build the product dimension: one row per product, including unsold products."""
    product_created_at = col("created_at").alias("product_created_at")
    return products.select("product_id", "product_name", product_created_at)


def dim_user(sessions: DataFrame) -> DataFrame:
    """Build the user dimension: each user's first session time, including non-buyers."""
    return sessions.groupBy("user_id").agg(
        F.min("created_at").alias("first_observed_session_at")
    )


def dim_date(*event_dfs: DataFrame) -> DataFrame:
    """Build the date dimension: one row per day from the earliest to the latest ``created_at``."""
    days = union_all(
        df.select(to_calendar_date("created_at").alias("day")) for df in event_dfs
    )
    bounds = days.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    calendar = bounds.select(explode_date_range("first_day", "last_day"))
    return calendar.withColumns(calendar_attributes("calendar_date"))


def aggregate_refunds(refunds: DataFrame, key: str) -> DataFrame:
    """Aggregate refunds by ``order_id`` or ``order_item_id``, regardless of date or sign."""
    return refunds.groupBy(key).agg(
        F.sum("refund_amount_usd").alias("refunded_usd"),
        count("*").alias("refund_events"),
        F.min("created_at").alias("first_refund_at"),
        F.max("created_at").alias("last_refund_at"),
    )


def pageviews_per_session(pageviews: DataFrame) -> DataFrame:
    """Return each session's pageview count and landing page (the pageview with the lowest ID)."""
    return pageviews.groupBy("website_session_id").agg(
        count("*").alias("pageview_count"),
        F.min("website_pageview_id").alias("landing_pageview_id"),
        min_by("pageview_url", "website_pageview_id").alias("landing_page"),
    )


def orders_per_session(orders: DataFrame) -> DataFrame:
    """Return the order count and total order value per session."""
    return orders.groupBy("website_session_id").agg(
        count("*").alias("order_count"), F.sum("price_usd").alias("ordered_usd")
    )


def _margins() -> list[Column]:
    """Return net revenue and margins. Refunds do not recover cost, so margins can be negative."""
    price = col("price_usd")
    cost = col("cogs_usd")
    refunded = zero_if_null("refunded_usd")
    return [
        cast_money(price - refunded).alias("net_revenue_usd"),
        cast_money(price - cost).alias("gross_margin_usd"),
        cast_money(price - refunded - cost).alias("margin_after_refunds_usd"),
    ]


def with_session_columns(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add the session's device and marketing columns, dropping orders with no matching session."""
    session_attributes = sessions.select("website_session_id", *ORDER_SESSION_COLUMNS)
    return orders.join(session_attributes, "website_session_id")


def order_fact_columns() -> list[Column | str]:
    """Return the order fact columns. The input needs session columns and ``refunded_usd``."""
    return [
        "order_id",
        "created_at",
        to_calendar_date("created_at").alias("order_date"),
        "website_session_id",
        "user_id",
        "primary_product_id",
        "items_purchased",
        col("price_usd").alias("gross_revenue_usd"),
        "cogs_usd",
        cast_money(zero_if_null("refunded_usd")).alias("refund_amount_usd"),
        *_margins(),
        *ORDER_SESSION_COLUMNS,
    ]


def fact_orders(
    orders: DataFrame, sessions: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Return one row per order with a matching session, attributing refunds to the order date."""
    return (
        with_session_columns(orders, sessions)
        .join(aggregate_refunds(refunds, "order_id"), "order_id", "left")
        .select(*order_fact_columns())
    )


def _select_order_attributes(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id",
        to_calendar_date("created_at").alias("order_date"),
        "user_id",
        "website_session_id",
    )


def fact_order_items(
    items: DataFrame, orders: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Return one row per item with a matching order, dated by that order.

    This fact is the source of product revenue. An item counts as refunded if any refund references
    it, even a refund of 0.00.
    """
    return (
        items.join(_select_order_attributes(orders), "order_id")
        .join(aggregate_refunds(refunds, "order_item_id"), "order_item_id", "left")
        .select(
            "order_item_id",
            "order_id",
            "product_id",
            "is_primary_item",
            "created_at",
            "order_date",
            "user_id",
            "website_session_id",
            col("price_usd").alias("gross_revenue_usd"),
            "cogs_usd",
            cast_money(zero_if_null("refunded_usd")).alias("refund_amount_usd"),
            zero_if_null("refund_events").alias("refund_event_count"),
            col("refund_events").isNotNull().cast("int").alias("is_refunded"),
            *_margins(),
        )
    )


def fact_refunds(refunds: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per refund whose item and order IDs both match, with refund and order dates."""
    return (
        refunds.join(items.select("order_item_id", "product_id"), "order_item_id")
        .join(_select_order_attributes(orders), "order_id")
        .select(
            "order_item_refund_id",
            "order_item_id",
            "order_id",
            "product_id",
            "user_id",
            "created_at",
            to_calendar_date("created_at").alias("refund_date"),
            "order_date",
            "refund_amount_usd",
        )
    )


def session_fact_columns() -> list[Column | str]:
    """Return the session fact columns. The input needs pageview and order aggregates."""
    pageview_count = zero_if_null("pageview_count")
    order_count = zero_if_null("order_count")
    return [
        "website_session_id",
        "created_at",
        to_calendar_date("created_at").alias("session_date"),
        "user_id",
        "is_repeat_session",
        "utm_source",
        "utm_campaign",
        "utm_content",
        "device_type",
        "http_referer",
        "landing_page",
        pageview_count.alias("pageview_count"),
        (pageview_count == 1).cast("int").alias("is_bounce"),
        order_count.alias("order_count"),
        (order_count > 0).cast("int").alias("is_converted"),
        cast_money(zero_if_null("ordered_usd")).alias("gross_revenue_usd"),
    ]


def fact_sessions(
    sessions: DataFrame, pageviews: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return one row per session, with its landing page, bounce and conversion flags, and revenue.

    Both aggregates are unique on the join key, so Spark eliminates a join that a query does not use.
    """
    return (
        sessions.join(pageviews_per_session(pageviews), "website_session_id", "left")
        .join(orders_per_session(orders), "website_session_id", "left")
        .select(*session_fact_columns())
    )


def fact_pageviews(pageviews: DataFrame) -> DataFrame:
    """Return one row per pageview, with its date."""
    return pageviews.select(
        "website_pageview_id",
        "website_session_id",
        "created_at",
        to_calendar_date("created_at").alias("pageview_date"),
        "pageview_url",
    )


class Star:
    """The eight star schema relations for a set of tables, as lazy DataFrames built on first use."""

    def __init__(self, tables: Tables):
        self._tables = tables
        self.is_stored = False

    @classmethod
    def of(cls, relations: Mapping[str, DataFrame]) -> "Star":
        """Create a star schema from prebuilt relations, such as those read from storage."""
        star = cls(Tables.of({})).replace(**relations)
        star.is_stored = True
        return star

    def replace(self, **relations: DataFrame) -> "Star":
        """Return a copy with the given relations replaced."""
        updated = copy(self)
        vars(updated).update(relations)
        return updated

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dim_product(self._tables.products)

    @cached_property
    def dim_user(self) -> DataFrame:
        return dim_user(self._tables.sessions)

    @cached_property
    def dim_date(self) -> DataFrame:
        tables = self._tables
        return dim_date(
            tables.sessions, tables.pageviews, tables.orders, tables.refunds
        )

    @cached_property
    def fact_orders(self) -> DataFrame:
        return fact_orders(
            self._tables.orders, self._tables.sessions, self._tables.refunds
        )

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return fact_order_items(
            self._tables.items, self._tables.orders, self._tables.refunds
        )

    @cached_property
    def fact_refunds(self) -> DataFrame:
        return fact_refunds(
            self._tables.refunds, self._tables.items, self._tables.orders
        )

    @cached_property
    def fact_sessions(self) -> DataFrame:
        return fact_sessions(
            self._tables.sessions, self._tables.pageviews, self._tables.orders
        )

    @cached_property
    def fact_pageviews(self) -> DataFrame:
        return fact_pageviews(self._tables.pageviews)
