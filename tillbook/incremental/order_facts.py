"""Incremental updates to the order fact table from new orders and late-arriving refunds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, when

from tillbook.functions.arithmetic import cast_money, zero_if_null
from tillbook.functions.dates import to_calendar_date
from tillbook.incremental.merge import (
    apply_batch_once,
    global_batch_number,
    keep_first_on_match,
    merge_action,
    merge_into,
    sum_on_match,
)
from tillbook.joins import prune_by_id_ranges
from tillbook.operators.star import (
    order_fact_columns,
    aggregate_refunds,
    with_session_columns,
)
from tillbook.sources.store import Change, Store

TABLE_NAME = "order_facts"
DAILY_TOTALS_TABLE = "daily_revenue"


def _update_daily_totals(change: Change, facts_df: DataFrame, is_new: Column) -> None:
    """Update daily totals. New orders add all refunds so far; existing orders add only new ones."""
    refund_delta = when(is_new, col("refunded_usd")).otherwise(
        col("newly_refunded_usd")
    )
    orders_df = facts_df.filter(isnotnull("inserted_in"))
    increments_df = orders_df.groupBy(
        to_calendar_date("created_at").alias("order_date")
    ).agg(
        count_if(is_new).alias("orders"),
        cast_money(zero_if_null(F.sum(when(is_new, col("price_usd"))))).alias(
            "gross_revenue_usd"
        ),
        cast_money(zero_if_null(F.sum(refund_delta))).alias("refunds_usd"),
    )
    when_matched = sum_on_match("orders", "gross_revenue_usd", "refunds_usd")
    merge_into(change, DAILY_TOTALS_TABLE, increments_df, ["order_date"], when_matched)


def merge_orders(
    change: Change,
    orders: DataFrame,
    refunds: DataFrame,
    sessions: DataFrame,
    with_daily_totals: bool = False,
) -> None:
    """Upsert a batch of orders and refunds by ``order_id``.

    ``sessions`` is the full session table; orders without a matching session are dropped. Daily
    totals are backfilled from the full fact table when first requested, then updated on every
    later batch, regardless of the writer.
    """
    batch_number = global_batch_number(change)
    enriched_orders_df = with_session_columns(
        orders, prune_by_id_ranges(sessions, orders, "website_session_id")
    )
    refund_totals_df = aggregate_refunds(refunds, "order_id").select(
        "order_id",
        cast_money("refunded_usd").alias("refunded_usd"),
        cast_money("refunded_usd").alias("newly_refunded_usd"),
    )
    updates_df = enriched_orders_df.withColumn("inserted_in", batch_number).join(
        refund_totals_df, "order_id", "full"
    )
    when_matched = {
        **sum_on_match("refunded_usd"),
        **keep_first_on_match("inserted_in"),
        "newly_refunded_usd": col("newly_refunded_usd"),
    }
    updates_df = updates_df.withColumn("changed_in", batch_number)
    merged_df = merge_into(change, TABLE_NAME, updates_df, ["order_id"], when_matched)
    if DAILY_TOTALS_TABLE in change.store.names:
        _update_daily_totals(
            change, merged_df, is_new=col("inserted_in") == batch_number
        )
    elif with_daily_totals:
        _update_daily_totals(change, change.read(TABLE_NAME), is_new=lit(True))


def merge_order_batch(
    target: str,
    batch_number: int,
    orders: DataFrame,
    refunds: DataFrame,
    sessions: DataFrame,
) -> bool:
    """Merge one batch into the order fact table at ``target``. Batch 0 is the initial load.

    A late-arriving refund updates its original order. Replaying a batch is a no-op.
    """
    return apply_batch_once(
        orders.sparkSession,
        target,
        batch_number,
        lambda change: merge_orders(change, orders, refunds, sessions),
    )


def read_order_facts(spark: SparkSession, target: str) -> DataFrame:
    """Read the order fact table, with the latest batch's ``merge_action`` on each row."""
    store = Store(spark, target)
    orders_df = store.read(TABLE_NAME).filter(isnotnull("inserted_in"))
    return orders_df.select(*order_fact_columns(), merge_action(store))
