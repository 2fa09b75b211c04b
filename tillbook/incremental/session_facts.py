"""Incremental updates to the session fact table from new sessions, pageviews and orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, least, lit, when

from tillbook.frames import create_empty_df
from tillbook.incremental.merge import (
    apply_batch_once,
    global_batch_number,
    keep_first_on_match,
    merge_action,
    merge_into,
    read_merged,
    stored,
    sum_on_match,
)
from tillbook.operators.star import (
    orders_per_session,
    pageviews_per_session,
    session_fact_columns,
)
from tillbook.schema import ORDERS, PAGEVIEWS, SESSIONS
from tillbook.sources.store import Change, Store

TABLE_NAME = "session_facts"

_MERGE_KEY = ["website_session_id"]


def _rows(
    sessions: DataFrame, pageviews: DataFrame, orders: DataFrame, batch_number: Column
) -> DataFrame:
    """Aggregate a batch to one row per session in the target table's schema."""
    activity_df = pageviews_per_session(pageviews).join(
        orders_per_session(orders), _MERGE_KEY, "full"
    )
    updates_df = sessions.withColumn("inserted_in", batch_number).join(
        activity_df, _MERGE_KEY, "full"
    )
    return updates_df.withColumn("changed_in", batch_number)


def merge_sessions(
    change: Change, sessions: DataFrame, pageviews: DataFrame, orders: DataFrame
) -> None:
    """Upsert a batch by ``website_session_id``.

    Each row stores its landing pageview ID, so a late-arriving pageview with a lower ID can replace
    the landing page without rereading earlier pageviews.
    """
    updates_df = _rows(sessions, pageviews, orders, global_batch_number(change))
    landing_id = least("landing_pageview_id", stored("landing_pageview_id"))
    has_new_landing = col("landing_pageview_id") == landing_id
    when_matched = {
        **sum_on_match("pageview_count", "order_count", "ordered_usd"),
        **keep_first_on_match("inserted_in"),
        "landing_pageview_id": landing_id,
        "landing_page": when(has_new_landing, col("landing_page")).otherwise(
            stored("landing_page")
        ),
    }
    merge_into(change, TABLE_NAME, updates_df, _MERGE_KEY, when_matched)


def merge_session_batch(
    target: str,
    batch_number: int,
    sessions: DataFrame,
    pageviews: DataFrame,
    orders: DataFrame,
) -> bool:
    """Merge one batch into the session fact table at ``target``. Batch 0 is the initial load.

    Replaying a batch is a no-op.
    """
    return apply_batch_once(
        sessions.sparkSession,
        target,
        batch_number,
        lambda change: merge_sessions(change, sessions, pageviews, orders),
    )


def read_session_facts(spark: SparkSession, target: str) -> DataFrame:
    """Read the session fact table, with the latest batch's ``merge_action`` on each row."""
    store = Store(spark, target)
    empty_dfs = [
        create_empty_df(spark, table.schema) for table in (SESSIONS, PAGEVIEWS, ORDERS)
    ]
    facts_df = read_merged(store, TABLE_NAME, _rows(*empty_dfs, lit(0)).schema)
    sessions_df = facts_df.filter(isnotnull("inserted_in"))
    return sessions_df.select(*session_fact_columns(), merge_action(store))
