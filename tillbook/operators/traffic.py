"""Marketing and page reports over the session and pageview facts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, sqrt

from tillbook.frames import grand_total
from tillbook.functions import labels, measures
from tillbook.functions.arithmetic import percent, ratio
from tillbook.functions.dates import REPORT_GRAINS, period_start
from tillbook.joins import splittable
from tillbook.operators.totals import (
    roll_up,
    roll_up_by_period,
    session_totals,
    sum_columns,
)
from tillbook.sources.scratch import checkpoint

MARKETING_SLICERS = ("traffic_source", "campaign", "device_type", "visitor_type")


def _session_share(fact_sessions: DataFrame) -> Column:
    """Return a group's share of all input sessions. The total count scans no joined tables."""
    return ratio("sessions", grand_total(fact_sessions, count("*"))).alias(
        "session_share"
    )


def _conversion_pct() -> Column:
    return percent("converted_sessions", "sessions").alias("conversion_pct")


def _landing_totals(fact_sessions: DataFrame) -> DataFrame:
    return session_totals(
        fact_sessions.filter("pageview_count > 0"), "landing_page", "device_type"
    )


def traffic_conversion(fact_sessions: DataFrame) -> DataFrame:
    """Compute conversion and revenue per session by source, campaign and device.

    Null UTM tags are preserved.
    """
    group_columns = ["utm_source", "utm_campaign", "device_type"]
    return (
        session_totals(fact_sessions, *group_columns)
        .select(
            *group_columns,
            "sessions",
            "converted_sessions",
            col("session_orders").alias("orders"),
            _conversion_pct().alias("session_conversion_pct"),
            measures.revenue_per_session(),
        )
        .orderBy(desc("sessions"), *group_columns)
    )


def landing_page_performance(fact_sessions: DataFrame) -> DataFrame:
    """Compute bounce and conversion by landing page and device, for sessions with a pageview."""
    return (
        _landing_totals(fact_sessions)
        .select(
            "landing_page",
            "device_type",
            "sessions",
            percent("bounced_sessions", "sessions").alias("bounce_pct"),
            _conversion_pct(),
        )
        .orderBy(desc("sessions"), "landing_page", "device_type")
    )


def landing_page_device_mix(fact_sessions: DataFrame) -> DataFrame:
    """Compute each landing page's conversion rate and device mix.

    A page with mostly mobile traffic can have a low overall rate even if it converts well on mobile.
    """
    page_window = Window.partitionBy("landing_page")
    page_sessions = F.sum("sessions").over(page_window)
    return _landing_totals(fact_sessions).select(
        "landing_page",
        "device_type",
        "sessions",
        measures.conversion_rate(),
        ratio("sessions", page_sessions).alias("device_share"),
        page_sessions.alias("page_sessions"),
        ratio(F.sum("converted_sessions").over(page_window), page_sessions).alias(
            "page_conversion_rate"
        ),
    )


def landing_page_lift(fact_sessions: DataFrame) -> DataFrame:
    """Compare each landing page's conversions with those expected from its device mix alone.

    A ``lift`` of 1 is average. ``z_score`` is the difference in standard deviations, which accounts
    for sampling noise on low-traffic pages; an absolute value above about 2 is worth investigating.
    """
    page_device_totals = checkpoint(
        _landing_totals(fact_sessions).select(
            "landing_page", "device_type", "sessions", "converted_sessions"
        )
    )
    device_rates = roll_up(page_device_totals, "device_type").select(
        "device_type", measures.conversion_rate()
    )
    expected = col("sessions") * col("conversion_rate")
    residual = col("converted_sessions") - col("expected_conversions")
    return (
        page_device_totals.join(splittable(device_rates), "device_type")
        .groupBy("landing_page")
        .agg(
            *sum_columns(page_device_totals),
            F.sum(expected).alias("expected_conversions"),
            F.sum(expected * (1 - col("conversion_rate"))).alias("variance"),
        )
        .withColumn("lift", ratio("converted_sessions", "expected_conversions"))
        .withColumn("z_score", ratio(residual, sqrt("variance")))
        .drop("variance")
    )


def repeat_vs_new(fact_sessions: DataFrame) -> DataFrame:
    """Compare conversion for repeat and new sessions, using ``is_repeat_session`` as supplied."""
    return session_totals(fact_sessions, "is_repeat_session").select(
        "is_repeat_session", "sessions", "converted_sessions", _conversion_pct()
    )


def visitor_type_share(fact_sessions: DataFrame) -> DataFrame:
    """Compute session share and conversion rate by visitor type label (new or repeat)."""
    return session_totals(fact_sessions, labels.visitor_type()).select(
        "visitor_type",
        "sessions",
        _session_share(fact_sessions),
        measures.conversion_rate(),
    )


def top_pages(pageviews: DataFrame) -> DataFrame:
    """Return the pageview count and exact distinct session count per URL, most viewed first."""
    return (
        pageviews.groupBy("pageview_url")
        .agg(
            count("*").alias("pageviews"),
            count_distinct("website_session_id").alias("sessions"),
        )
        .orderBy(desc("pageviews"), "pageview_url")
    )


def traffic_trend(
    fact_sessions: DataFrame, grains: Sequence[str] = REPORT_GRAINS
) -> DataFrame:
    """Compute session count, conversion rate and revenue per session by session start period."""
    return roll_up_by_period(
        session_totals(fact_sessions, "session_date"), "session_date", grains
    ).select(
        "grain",
        "period_start",
        "sessions",
        measures.conversion_rate(),
        measures.revenue_per_session(),
    )


def device_performance(fact_sessions: DataFrame) -> DataFrame:
    """Compute session share, conversion rate, orders and revenue by device."""
    return session_totals(fact_sessions, "device_type").select(
        "device_type",
        "sessions",
        _session_share(fact_sessions),
        measures.conversion_rate(),
        col("session_orders").alias("orders"),
        measures.session_revenue(),
        measures.revenue_per_session(),
    )


def source_performance(fact_sessions: DataFrame) -> DataFrame:
    """Compute session share, conversion, bounce and revenue per session by traffic source."""
    return session_totals(fact_sessions, labels.traffic_source()).select(
        "traffic_source",
        "sessions",
        _session_share(fact_sessions),
        measures.conversion_rate(),
        measures.bounce_rate(),
        measures.revenue_per_session(),
    )


def campaign_performance(fact_sessions: DataFrame) -> DataFrame:
    """Compute share of all sessions, conversion, bounce and revenue by source and campaign."""
    return session_totals(
        fact_sessions, labels.traffic_source(), labels.campaign()
    ).select(
        "traffic_source",
        "campaign",
        "sessions",
        _session_share(fact_sessions),
        measures.conversion_rate(),
        measures.bounce_rate(),
        measures.session_revenue(),
    )


def channel_device_trend(
    fact_sessions: DataFrame, source: str, campaign: str, grain: str = "quarter"
) -> DataFrame:
    """Compute one channel's conversion rate by device and period (column ``<grain>_start``)."""
    period_column = f"{grain}_start"
    channel_sessions = fact_sessions.filter(
        (col("utm_source") == source) & (col("utm_campaign") == campaign)
    ).withColumn(period_column, period_start("session_date", grain))
    return session_totals(channel_sessions, period_column, "device_type").select(
        period_column,
        "device_type",
        "sessions",
        "converted_sessions",
        measures.conversion_rate(),
    )


def no_utm_referer_mix(sessions: DataFrame) -> DataFrame:
    """Count sessions with no UTM source by referer, to separate organic search from direct visits."""
    untagged = sessions.filter(col("utm_source").isNull())
    return (
        untagged.groupBy("http_referer")
        .agg(count("*").alias("sessions"))
        .select("http_referer", "sessions", _session_share(untagged))
    )


def marketing_cube(fact_sessions: DataFrame) -> DataFrame:
    """Compute session measures for every combination of the marketing slicers; null means all.

    The cube expands each input row into 16, so sessions are pre-aggregated first.
    """
    base_totals = session_totals(
        fact_sessions.withColumns(labels.session_labels()), *MARKETING_SLICERS
    )
    return (
        base_totals.cube(*MARKETING_SLICERS)
        .agg(*sum_columns(base_totals))
        .select(
            *MARKETING_SLICERS,
            measures.total_sessions(),
            measures.converted_sessions(),
            measures.conversion_rate(),
            measures.bounce_rate(),
            measures.session_revenue(),
        )
    )
