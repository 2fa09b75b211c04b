"""Detect anomalies that pass the quality gate's key and rule checks but still distort reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    isnotnull,
    lead,
    least,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from tillbook.frames import explode_rows, union_all
from tillbook.functions.arithmetic import cast_money
from tillbook.functions.dates import to_calendar_date
from tillbook.schema import ORDERS, PAGEVIEWS, REFUNDS, SESSIONS, Table
from tillbook.sources.tables import Tables


def duplicate_events(tables: Tables) -> DataFrame:
    """Find pageviews, orders and refunds recorded more than once under different ids.

    Returns one row per group of records that differ only by id, with the amount by which the
    duplicates inflate reports. Items are excluded, since an order can contain a product twice.
    """

    def find_duplicates(table: Table) -> DataFrame:
        amount = col(table.control_amount) if table.control_amount else lit(None)
        return (
            tables[table]
            .groupBy(*table.columns[1:])
            .agg(F.min(table.key).alias("first_id"), count("*").alias("copies"))
            .filter("copies > 1")
            .select(
                lit(table.name).alias("table_name"),
                "first_id",
                "created_at",
                "copies",
                cast_money(amount * (col("copies") - 1)).alias("surplus_usd"),
            )
        )

    return union_all(map(find_duplicates, (PAGEVIEWS, ORDERS, REFUNDS)))


def repeat_flag_mismatches(sessions: DataFrame) -> DataFrame:
    """Find sessions whose repeat flag is inconsistent with the user's session history.

    Only a user's earliest session (ties broken by lowest id) should count as new. The join key is
    the session id, so users with very many sessions do not cause skew.
    """
    first_session_id = min_by(
        "website_session_id", struct("created_at", "website_session_id")
    )
    first_sessions = (
        sessions.groupBy("user_id")
        .agg(first_session_id.alias("website_session_id"))
        .select("website_session_id", lit(True).alias("is_first"))
    )
    return (
        sessions.join(first_sessions, "website_session_id", "left")
        .filter(col("is_repeat_session") == isnotnull("is_first"))
        .select("website_session_id", "user_id", "is_repeat_session")
    )


def activity_gaps(tables: Tables, baseline_days: int = 28) -> DataFrame:
    """Find date gaps in sessions, pageviews or orders, which suggest an outage or a missing file.

    Each table should cover the combined date range of all three, so a feed that starts late, ends
    early or is empty also has a gap. ``expected_rows`` estimates the missing rows from the daily
    rate over the preceding ``baseline_days``, to distinguish data loss from low traffic. It is
    null if no rows precede the gap.
    """
    feeds = (SESSIONS, PAGEVIEWS, ORDERS)
    events = union_all(
        tables[table].select(
            to_calendar_date("created_at").alias("day"), lit(table.name).alias("feed")
        )
        for table in feeds
    )
    count_exprs = [(table.name, count_if(col("feed") == table.name)) for table in feeds]
    # One row per feed for every day with activity in any feed.
    daily_counts = events.groupBy("day").agg(
        explode_rows(["table_name", "rows"], count_exprs)
    )
    feed_window = Window.partitionBy("table_name")
    boundary_dates = array(
        when(col("day") == F.min("day").over(feed_window), date_sub("day", 1)),
        when(col("rows") > 0, col("day")),
        when(col("day") == F.max("day").over(feed_window), date_add("day", 1)),
    )
    # Gaps lie between boundary dates: the feed's active days and the days just outside the range.
    boundaries = (
        daily_counts.withColumn("marks", array_compact(boundary_dates))
        .withColumn("mark", explode("marks"))
        .withColumn("rows", when(col("mark") == col("day"), col("rows")))
    )
    date_window = feed_window.orderBy(unix_date("mark"))
    baseline_rows = F.sum("rows").over(date_window.rangeBetween(1 - baseline_days, 0))
    first_active_date = F.min(when(isnotnull("rows"), col("mark"))).over(date_window)
    daily_rate = baseline_rows / least(
        datediff("mark", first_active_date) + 1, lit(baseline_days)
    )
    idle_days = datediff(lead("mark").over(date_window), "mark") - 1
    return boundaries.select(
        "table_name",
        date_add("mark", 1).alias("first_idle_date"),
        idle_days.alias("idle_days"),
        (idle_days * daily_rate).alias("expected_rows"),
    ).filter("idle_days > 0")
