"""Customer analytics reports.

A shared guest account can heavily skew sessions and orders by user, so each user's rows are
aggregated before any window is applied, and only use joins whose skewed partitions can be split.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    desc,
    first,
    isnotnull,
    min_by,
    struct,
    unix_date,
    when,
)

from tillbook.frames import grand_total
from tillbook.functions import labels, measures
from tillbook.functions.arithmetic import cast_money, zero_if_null, ratio
from tillbook.functions.dates import to_calendar_date, month_index, month_start
from tillbook.joins import splittable
from tillbook.operators.star import aggregate_refunds
from tillbook.operators.totals import roll_up, order_totals, sum_columns


def top_users(fact_orders: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` users by lifetime net revenue, breaking ties by lowest id."""
    return (
        order_totals(fact_orders, "user_id")
        .select("user_id", "orders", measures.net_revenue())
        .orderBy(desc("net_revenue_usd"), "user_id")
        .limit(limit)
    )


def buyer_cohorts(fact_orders: DataFrame) -> DataFrame:
    """Compute retention and revenue per first-order month cohort, for each month it has orders."""
    first_month = F.min("month_start").over(Window.partitionBy("user_id"))
    buyer_months = (
        order_totals(fact_orders, "user_id", month_start("order_date"))
        .withColumn("cohort_month", first_month)
        .withColumn(
            "months_since", month_index("month_start") - month_index("cohort_month")
        )
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    # Every member of a cohort is active in its first month.
    cohort_buyers = first("active_buyers").over(cohort_window)
    return (
        buyer_months.groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_buyers"), *sum_columns(buyer_months))
        .withColumn("net_revenue_usd", measures.net_revenue())
        .select(
            "cohort_month",
            "months_since",
            cohort_buyers.alias("cohort_buyers"),
            "active_buyers",
            ratio("active_buyers", cohort_buyers).alias("retention_rate"),
            "net_revenue_usd",
            cast_money(F.sum("net_revenue_usd").over(cohort_window)).alias(
                "cumulative_net_revenue_usd"
            ),
        )
    )


def first_touch_revenue(
    orders: DataFrame, sessions: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Aggregate revenue by the visitor's first-touch source and the converting session's source.

    The visitor is the user of the converting session. This may differ from the order's own user
    and is not available in the order fact table.
    """
    sort_key = struct("created_at", "website_session_id")
    first_touch = sessions.groupBy("user_id").agg(
        min_by(labels.traffic_source(), sort_key).alias("first_source")
    )
    conversions = (
        orders.drop("user_id")
        .join(aggregate_refunds(refunds, "order_id"), "order_id", "left")
        .join(sessions, "website_session_id")
        .groupBy("user_id", labels.traffic_source().alias("closing_source"))
        .agg(
            count("*").alias("orders"),
            F.sum("price_usd").alias("order_revenue_usd"),
            F.sum(zero_if_null("refunded_usd")).alias("order_refunds_usd"),
        )
    )
    source_columns = ["first_source", "closing_source"]
    return roll_up(conversions.join(first_touch, "user_id"), *source_columns).select(
        *source_columns, "orders", measures.gross_revenue(), measures.net_revenue()
    )


def linear_attribution_revenue(
    orders: DataFrame, sessions: DataFrame, refunds: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Attribute orders and net revenue to traffic sources using a linear attribution model.

    Each order is split equally across the visitor's sessions in the ``lookback_days`` whole
    calendar days ending on the day of the converting session. Orders are never joined to every
    session they credit. Instead, over one row per visitor and day, a lookback window counts the
    sessions that share the day's orders, and a lookahead window sums the credit per session.
    """
    if lookback_days < 1:
        raise ValueError(
            f"An order must be shared over at least one day, not {lookback_days}"
        )
    sales = (
        orders.join(aggregate_refunds(refunds, "order_id"), "order_id", "left")
        .groupBy("website_session_id")
        .agg(
            count("*").alias("orders"),
            F.sum(col("price_usd") - zero_if_null("refunded_usd")).alias(
                "net_revenue_usd"
            ),
        )
    )
    metrics = ["orders", "net_revenue_usd"]
    session_count = count("*").alias("sessions")
    day = unix_date(to_calendar_date("created_at")).alias("day")
    user_window = Window.partitionBy("user_id").orderBy("day")
    lookback = user_window.rangeBetween(1 - lookback_days, 0)
    lookahead = user_window.rangeBetween(0, lookback_days - 1)
    session_credits = [
        zero_if_null(F.sum(ratio(name, "sharers")).over(lookahead)).alias(name)
        for name in metrics
    ]
    credit_per_session = (
        sessions.join(sales, "website_session_id", "left")
        .groupBy("user_id", day)
        .agg(session_count, *[F.sum(name).alias(name) for name in metrics])
        .withColumn("sharers", F.sum("sessions").over(lookback))
        .select("user_id", "day", *session_credits)
    )
    credited_totals = [
        F.sum(col("sessions") * col(name)).alias(f"credited_{name}") for name in metrics
    ]
    return (
        sessions.groupBy("user_id", day, labels.traffic_source())
        .agg(session_count)
        .join(credit_per_session, ["user_id", "day"])
        .groupBy("traffic_source")
        .agg(F.sum("sessions").alias("sessions"), *credited_totals)
    )


def time_to_first_order(fact_sessions: DataFrame) -> DataFrame:
    """Compute the average visits and days to a buyer's first order, by first-touch source.

    Both are measured from the visitor's first session through their first converting session.
    """
    sort_key = struct("created_at", "website_session_id")
    buyers = (
        fact_sessions.groupBy("user_id")
        .agg(
            min_by(labels.traffic_source(), sort_key).alias("first_source"),
            F.min(sort_key).alias("opening"),
            F.min(when(col("is_converted") == 1, sort_key)).alias("closing"),
        )
        .filter(isnotnull("closing"))
    )
    is_first_conversion = sort_key == col("closing")
    is_first_session = sort_key == col("opening")
    days_elapsed = date_diff("session_date", to_calendar_date("opening.created_at"))
    return (
        fact_sessions.join(splittable(buyers), "user_id")
        .filter(sort_key <= col("closing"))
        .groupBy("first_source")
        .agg(
            count_if(is_first_conversion).alias("buyers"),
            count_if(is_first_conversion & is_first_session).alias(
                "first_visit_buyers"
            ),
            ratio(count("*"), count_if(is_first_conversion)).alias("average_visits"),
            avg(when(is_first_conversion, days_elapsed)).alias("average_days"),
        )
    )


def _bucketise(value: Column, lower_bounds: Sequence[int]) -> Column:
    """Return the highest of ``lower_bounds`` that is less than or equal to ``value``."""
    return coalesce(
        *[when(value >= bound, bound) for bound in sorted(lower_bounds, reverse=True)]
    )


def buyer_segments(
    fact_orders: DataFrame,
    idle_days: Sequence[int] = (0, 31, 91, 366),
    order_counts: Sequence[int] = (1, 2, 3, 5),
) -> DataFrame:
    """Segment buyers by order recency and frequency, and compute each segment's net revenue.

    ``idle_days`` and ``order_counts`` give the lower bound of each bucket. Recency is measured
    relative to the shop's latest order date.
    """
    buyers = fact_orders.groupBy("user_id").agg(
        F.max("order_date").alias("last_day"),
        count("*").alias("orders"),
        F.sum("net_revenue_usd").alias("spent"),
    )
    as_of_date = grand_total(fact_orders, F.max("order_date"))
    return (
        buyers.withColumn("idle_days", date_diff(as_of_date, "last_day"))
        .groupBy(
            _bucketise(col("idle_days"), idle_days).alias("idle_days_from"),
            _bucketise(col("orders"), order_counts).alias("orders_from"),
        )
        .agg(
            count("*").alias("buyers"),
            F.sum("orders").alias("orders"),
            cast_money(F.sum("spent")).alias("net_revenue_usd"),
        )
        .withColumn("net_revenue_per_buyer_usd", ratio("net_revenue_usd", "buyers"))
    )
