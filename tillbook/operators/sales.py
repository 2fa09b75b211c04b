"""Sales reports over the order fact table.

The window functions here run over one row per calendar period, so their input size is bounded by
the number of periods rather than the number of orders.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, lit, month, struct, when, year

from tillbook.frames import explode_rows, combine_single_rows, union_all
from tillbook.functions import measures
from tillbook.functions.arithmetic import growth_rate, cast_money, percent, ratio
from tillbook.functions.dates import (
    REPORT_GRAINS,
    month_start,
    period_end,
    period_start,
)
from tillbook.operators.totals import (
    item_totals,
    order_totals,
    roll_up_by_period,
    refund_totals,
    session_totals,
    sum_columns,
)


def _revenue() -> Column:
    return measures.gross_revenue().alias("revenue_usd")


def sales_kpis(fact_orders: DataFrame) -> DataFrame:
    """Return a single row with orders, distinct buyers, units, revenue, refunds, order value and margin."""
    per_buyer = order_totals(fact_orders, "user_id")
    return per_buyer.agg(
        count("*").alias("purchasing_users"), *sum_columns(per_buyer)
    ).select(
        measures.total_orders().alias("orders"),
        "purchasing_users",
        "units",
        measures.gross_revenue(),
        measures.refunds_by_sale_date(),
        measures.net_revenue(),
        measures.average_order_value(),
        measures.margin_after_refunds(),
    )


def kpi_summary(
    fact_orders: DataFrame,
    fact_order_items: DataFrame,
    fact_sessions: DataFrame,
    fact_refunds: DataFrame,
) -> DataFrame:
    """Return a single row of KPIs from all four fact tables, each aggregated independently."""
    totals = [
        order_totals(fact_orders),
        item_totals(fact_order_items),
        session_totals(fact_sessions),
        refund_totals(fact_refunds),
    ]
    return combine_single_rows(totals).select(
        measures.total_orders(),
        measures.gross_revenue(),
        measures.refunds_by_sale_date(),
        measures.net_revenue(),
        measures.average_order_value(),
        measures.refund_share(),
        "items_sold",
        measures.product_gross_revenue().alias("product_revenue_usd"),
        measures.product_margin(),
        measures.item_refund_rate(),
        measures.total_sessions(),
        measures.converted_sessions(),
        measures.conversion_rate(),
        measures.bounce_rate(),
        ratio("order_revenue_usd", "sessions").alias("revenue_per_session_usd"),
        "refund_events",
        measures.refunds_by_refund_date(),
    )


def monthly_sales_growth(fact_orders: DataFrame) -> DataFrame:
    """Return monthly orders and revenue, with growth over the most recent prior month with orders."""
    revenue = col("revenue_usd")
    previous_revenue = col("previous_month_revenue")
    return (
        order_totals(fact_orders, month_start("order_date"))
        .select("month_start", "orders", _revenue())
        .withColumn(
            "previous_month_revenue", lag(revenue).over(Window.orderBy("month_start"))
        )
        .withColumn(
            "revenue_growth_pct", percent(revenue - previous_revenue, previous_revenue)
        )
        .orderBy("month_start")
    )


def yearly_sales_growth(fact_orders: DataFrame) -> DataFrame:
    """Return orders, revenue and average order value per calendar year, with year-over-year growth."""
    year_window = Window.orderBy("order_year")
    is_consecutive_year = lag("order_year").over(year_window) == col("order_year") - 1

    def compute_yoy_growth(metric: str) -> Column:
        return when(
            is_consecutive_year, growth_rate(metric, lag(metric).over(year_window))
        )

    return (
        order_totals(fact_orders, year("order_date").alias("order_year"))
        .select("order_year", "orders", _revenue(), measures.average_order_value())
        .withColumns(
            {
                "revenue_growth": compute_yoy_growth("revenue_usd"),
                "order_growth": compute_yoy_growth("orders"),
                "order_value_growth": compute_yoy_growth("average_order_value_usd"),
            }
        )
        .orderBy("order_year")
    )


def order_seasonality(fact_orders: DataFrame, years: Sequence[int]) -> DataFrame:
    """Aggregate orders by month of the year across ``years``, which should be complete years."""
    filtered_orders = fact_orders.filter(year("order_date").isin(list(years)))
    total_orders = F.sum("orders").over(Window.partitionBy())
    return (
        order_totals(filtered_orders, month("order_date").alias("month_number"))
        .select("month_number", "orders", _revenue())
        .withColumn("order_share", ratio("orders", total_orders))
        .orderBy("month_number")
    )


def peak_months(fact_orders: DataFrame, fact_refunds: DataFrame) -> DataFrame:
    """Return the peak sales month and the peak refund month, breaking ties by earliest month."""

    def find_peak_month(
        kind: str, monthly_totals: DataFrame, amount_col: str, count_col: str
    ) -> DataFrame:
        months = monthly_totals.select(
            lit(kind).alias("peak_kind"),
            "month_start",
            cast_money(amount_col).alias("amount_usd"),
            col(count_col).alias("event_count"),
        )
        return months.orderBy(desc("amount_usd"), "month_start").limit(1)

    sales = order_totals(fact_orders, month_start("order_date"))
    refunds = refund_totals(fact_refunds, month_start("refund_date"))
    return find_peak_month("sales", sales, "order_revenue_usd", "orders").unionByName(
        find_peak_month("refunds", refunds, "refunds_paid_usd", "refund_events")
    )


def revenue_by_device(fact_orders: DataFrame) -> DataFrame:
    """Return orders, gross and net revenue, and average order value by device type."""
    return (
        order_totals(fact_orders, "device_type")
        .select(
            "device_type",
            "orders",
            measures.gross_revenue(),
            measures.net_revenue(),
            measures.average_order_value(),
        )
        .orderBy(desc("gross_revenue_usd"), "device_type")
    )


def basket_trend(
    fact_orders: DataFrame, grains: Sequence[str] = REPORT_GRAINS
) -> DataFrame:
    """Return items per order and multi-item order share per period, using order-level item counts."""
    return roll_up_by_period(
        order_totals(fact_orders, "order_date"), "order_date", grains
    ).select(
        "grain",
        "period_start",
        "orders",
        "units",
        "multi_item_orders",
        ratio("multi_item_orders", "orders").alias("multi_item_share"),
        ratio("units", "orders").alias("items_per_order"),
    )


def gross_margin_trend(
    fact_orders: DataFrame, grains: Sequence[str] = REPORT_GRAINS
) -> DataFrame:
    """Return revenue, gross margin and gross margin rate per period, before refunds."""
    return roll_up_by_period(
        order_totals(fact_orders, "order_date"), "order_date", grains
    ).select(
        "grain",
        "period_start",
        _revenue(),
        measures.gross_margin(),
        ratio(measures.gross_margin(), _revenue()).alias("gross_margin_rate"),
    )


def data_coverage(
    fact_orders: DataFrame,
    fact_refunds: DataFrame,
    grains: Sequence[str] = REPORT_GRAINS,
) -> DataFrame:
    """Return the order and refund date ranges, flagging partial first and last periods."""
    columns = [
        "grain",
        "first_date",
        "last_date",
        "first_period_partial",
        "last_period_partial",
    ]
    first_date = col("first_date")
    last_date = col("last_date")

    def build_coverage_row(grain: str) -> tuple:
        is_first_partial = first_date != period_start("first_date", grain)
        is_last_partial = last_date != period_end("last_date", grain)
        return grain, first_date, last_date, is_first_partial, is_last_partial

    def get_date_range(fact_name: str, df: DataFrame, date_col: str) -> DataFrame:
        bounds = df.agg(
            F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date")
        )
        return bounds.filter(first_date.isNotNull()).withColumn(
            "fact_name", lit(fact_name)
        )

    date_ranges = union_all(
        [
            get_date_range("orders", fact_orders, "order_date"),
            get_date_range("refunds", fact_refunds, "refund_date"),
        ]
    )
    return date_ranges.select(
        "fact_name", explode_rows(columns, map(build_coverage_row, grains))
    )


def growth_drivers(fact_sessions: DataFrame) -> DataFrame:
    """Decompose quarterly year-over-year revenue change into traffic, conversion and value effects.

    Revenue is sessions times conversion rate times revenue per converted session. The factors are
    substituted sequentially, so the effects add up to the total change. Both quarters must have at
    least one converted session.
    """
    quarter = period_start("session_date", "quarter").alias("quarter_start")
    factors = struct(
        year("quarter_start").alias("year"),
        col("sessions").alias("traffic"),
        measures.conversion_rate().alias("conversion"),
        ratio("session_revenue_usd", "converted_sessions").alias("value"),
        col("session_revenue_usd").alias("revenue"),
    )
    quarter_window = Window.partitionBy(F.quarter("quarter_start")).orderBy(
        "quarter_start"
    )
    current, prior = col("new"), col("old")
    traffic_effect = (current.traffic - prior.traffic) * prior.conversion * prior.value
    conversion_effect = (
        current.traffic * (current.conversion - prior.conversion) * prior.value
    )
    value_effect = current.traffic * current.conversion * (current.value - prior.value)
    return (
        session_totals(fact_sessions, quarter)
        .filter("converted_sessions > 0")
        .select("quarter_start", factors.alias("new"))
        .withColumn("old", lag(current).over(quarter_window))
        .filter(prior.year == current.year - 1)
        .select(
            "quarter_start",
            cast_money(current.revenue - prior.revenue).alias("revenue_change_usd"),
            traffic_effect.alias("traffic_effect_usd"),
            conversion_effect.alias("conversion_effect_usd"),
            value_effect.alias("value_effect_usd"),
        )
    )
