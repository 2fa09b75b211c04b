"""Approximate distinct counts and quantiles, for when exact results are too expensive.

Sketches are built within each task and then merged, so each page or day shuffles only a few
kilobytes per task regardless of its row count.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    year,
)

from tillbook.frames import union_all
from tillbook.functions.arithmetic import zero_if_null
from tillbook.functions.dates import to_calendar_date, explode_date_range
from tillbook.joins import salted_join

# HyperLogLog with 2**14 registers: a standard error below 1%, and nearly exact for small sets.
_REGISTER_BITS = 14

# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def _sketch(id_col: str) -> Column:
    return hll_sketch_agg(id_col, _REGISTER_BITS)


def page_reach(pageviews: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the exact pageview count and approximate distinct sessions and users per URL."""
    session_users = sessions.select("website_session_id", "user_id")
    return (
        salted_join(pageviews, session_users, "website_session_id", "left", narrow=True)
        .groupBy("pageview_url")
        .agg(
            count("*").alias("pageviews"),
            hll_sketch_estimate(_sketch("website_session_id")).alias("approx_sessions"),
            hll_sketch_estimate(_sketch("user_id")).alias("approx_users"),
        )
    )


def daily_user_sketches(sessions: DataFrame) -> DataFrame:
    """Return an exact ``sessions`` count and an HLL sketch of ``users`` for each day with sessions."""
    return sessions.groupBy(to_calendar_date("created_at").alias("calendar_date")).agg(
        count("*").alias("sessions"), _sketch("user_id").alias("users")
    )


def _estimated_users(sketches: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches, allowDifferentLgConfigK=True))


def active_users_between(
    daily_sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Merge the daily sketches in a date range into a single row of sessions and estimated users."""
    return daily_sketches.filter(col("calendar_date").between(first_day, last_day)).agg(
        zero_if_null(F.sum("sessions")).alias("sessions"),
        _estimated_users(col("users")).alias("users"),
    )


def rolling_active_users(
    daily_sketches: DataFrame, window_sizes: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return daily sessions and estimated users per trailing window, including days with no activity."""
    bounds = daily_sketches.agg(
        F.min("calendar_date").alias("first"), F.max("calendar_date").alias("last")
    )
    calendar = bounds.select(explode_date_range("first", "last"))

    def estimate_rolling_users(window_days: int) -> DataFrame:
        window_end_dates = explode_date_range("day", date_add("day", window_days - 1))
        exploded = daily_sketches.withColumnRenamed("calendar_date", "day").select(
            "users", window_end_dates
        )
        estimate = _estimated_users(col("users")).alias(f"users_{window_days}d")
        return exploded.groupBy("calendar_date").agg(estimate)

    metrics = union_all(
        [daily_sketches.drop("users"), *map(estimate_rolling_users, window_sizes)]
    )
    metric_cols = [name for name in metrics.columns if name != "calendar_date"]
    return (
        calendar.join(metrics, "calendar_date", "left")
        .groupBy("calendar_date")
        .agg(*[zero_if_null(F.max(name)).alias(name) for name in metric_cols])
    )


def order_value_quantiles(
    fact_orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per year and device; each result is an observed value."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("gross_revenue_usd", fractions, _QUANTILE_ACCURACY)
    return fact_orders.groupBy(
        year("order_date").alias("order_year"), "device_type"
    ).agg(
        count("*").alias("orders"),
        *[
            quantiles[i].alias(f"p{percentile}_usd")
            for i, percentile in enumerate(percentiles)
        ],
    )
