"""Daily gross and net revenue, updated incrementally from streams of orders and refunds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.arithmetic import cast_money
from tillbook.incremental.merge import read_merged
from tillbook.incremental.order_facts import DAILY_TOTALS_TABLE, merge_orders
from tillbook.sources.store import Store
from tillbook.streaming.runner import start_merge_query

_DAILY_REVENUE_SCHEMA = (
    "order_date date, orders long, gross_revenue_usd dec(38,2), refunds_usd dec(38,2)"
)


def start_daily_revenue(
    orders: DataFrame,
    refunds: DataFrame,
    sessions: DataFrame,
    target: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain order facts and daily totals in ``target``; a late refund restates the order date.

    ``sessions`` is a static table, and only orders with a matching session are counted.
    """
    merge_fn = partial(merge_orders, sessions=sessions, with_daily_totals=True)
    return start_merge_query(
        {"orders": orders, "refunds": refunds}, target, merge_fn, trigger_interval
    )


def read_daily_revenue(spark: SparkSession, target: str) -> DataFrame:
    """Return the order count, gross revenue, refunds and net revenue for each day with orders."""
    net_revenue = cast_money(col("gross_revenue_usd") - col("refunds_usd"))
    daily_totals = read_merged(
        Store(spark, target), DAILY_TOTALS_TABLE, _DAILY_REVENUE_SCHEMA
    )
    return daily_totals.withColumn("net_revenue_usd", net_revenue)
