"""The session fact table, updated incrementally from streams of sessions, pageviews and orders."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.incremental.session_facts import merge_sessions
from tillbook.streaming.runner import start_merge_query


def start_session_facts(
    sessions: DataFrame,
    pageviews: DataFrame,
    orders: DataFrame,
    target: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each changed session into ``target``, handling out-of-order and arbitrarily late rows.

    Read the result with :func:`tillbook.incremental.session_facts.read_session_facts`.
    """
    streams = {"sessions": sessions, "pageviews": pageviews, "orders": orders}
    return start_merge_query(streams, target, merge_sessions, trigger_interval)
