"""Streaming alerts for items whose cumulative refunds exceed their price."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.arithmetic import cast_money
from tillbook.incremental.merge import merge_into, read_merged, stored, sum_on_match
from tillbook.joins import prune_by_id_ranges
from tillbook.operators.star import aggregate_refunds
from tillbook.sources.store import Change, Store
from tillbook.streaming.runner import start_merge_query

# Every item that was ever over-refunded; resolved alerts are retained with ``is_open`` false.
ALERTS_TABLE = "over_refund_alerts"

_ITEM_REFUNDS_TABLE = "item_refunds"
_MERGE_KEY = ["order_item_id"]


def _merge_batch(change: Change, refunds: DataFrame, items: DataFrame) -> None:
    increments = (
        aggregate_refunds(refunds, "order_item_id")
        .join(prune_by_id_ranges(items, refunds, "order_item_id"), _MERGE_KEY)
        .select(
            "order_item_id",
            "price_usd",
            cast_money("refunded_usd").alias("refunded_usd"),
            "refund_events",
            "last_refund_at",
        )
    )
    when_matched = {
        **sum_on_match("refunded_usd", "refund_events"),
        "last_refund_at": greatest("last_refund_at", stored("last_refund_at")),
    }
    totals = merge_into(
        change, _ITEM_REFUNDS_TABLE, increments, _MERGE_KEY, when_matched
    )
    totals = totals.withColumn("is_open", col("refunded_usd") > col("price_usd"))

    alerts = totals.filter("is_open")
    if ALERTS_TABLE in change.store.names:
        not_over_refunded = totals.filter("NOT is_open")
        resolved = not_over_refunded.join(
            change.store.lookup(ALERTS_TABLE, not_over_refunded),
            _MERGE_KEY,
            "left_semi",
        )
        alerts = alerts.unionByName(resolved)
    change.upsert(ALERTS_TABLE, alerts, _MERGE_KEY)


def start_over_refund_alerts(
    refunds: DataFrame,
    items: DataFrame,
    target: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Open an alert when an item's refunds exceed its price, and resolve it when they no longer do.

    ``items`` is a static table; refunds with no matching item are ignored.
    """
    return start_merge_query(
        {"refunds": refunds},
        target,
        partial(_merge_batch, items=items),
        trigger_interval,
    )


def read_open_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Return over-refunded items with their price, refund total and count, and last refund time."""
    schema = """order_item_id long, price_usd dec(12,2), refunded_usd dec(38,2),
        refund_events long, last_refund_at timestamp_ntz, is_open boolean"""
    return (
        read_merged(Store(spark, target), ALERTS_TABLE, schema)
        .filter("is_open")
        .drop("is_open")
    )
