"""Refund reports.

A refund has two dates. Reports over the refund fact table use the payment date, which shows cash
flow. Reports over the item fact table use the sale date, which shows product quality issues.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, floor

from tillbook.frames import grand_total
from tillbook.functions import measures
from tillbook.functions.arithmetic import cast_money, ratio
from tillbook.functions.dates import (
    REPORT_GRAINS,
    month_start,
    period_start,
    year_month,
)
from tillbook.joins import splittable
from tillbook.operators.totals import (
    item_totals,
    roll_up_by_period,
    roll_up_by_product_name,
    refund_totals,
    sum_columns,
    with_product_name,
)
from tillbook.sources.scratch import checkpoint


def _refund_rate() -> Column:
    return measures.item_refund_rate().alias("refund_rate")


def refunds_by_month(fact_refunds: DataFrame) -> DataFrame:
    """Return refund events, distinct refunded orders and amounts by payment month."""
    month = year_month("refund_date").alias("refund_month")
    per_order = refund_totals(splittable(fact_refunds), month, "order_id")
    return (
        per_order.groupBy("refund_month")
        .agg(count("*").alias("refunded_orders"), *sum_columns(per_order))
        .select(
            "refund_month",
            "refund_events",
            "refunded_orders",
            measures.refunds_by_refund_date().alias("refunds_usd"),
        )
        .orderBy("refund_month")
    )


def refund_delays(fact_refunds: DataFrame) -> DataFrame:
    """Aggregate refunds by whole weeks since the sale, with the cumulative share of refund events.

    This shows how long a sale period's refund rate keeps rising. A refund dated before its order
    has a negative week. The windows run over one row per week.
    """
    weeks = floor(datediff("refund_date", "order_date") / 7).cast("int")
    cumulative_refunds = F.sum("refund_events").over(Window.orderBy("weeks_since_sale"))
    total_refunds = F.sum("refund_events").over(Window.partitionBy())
    return refund_totals(fact_refunds, weeks.alias("weeks_since_sale")).select(
        "weeks_since_sale",
        "refund_events",
        measures.refunds_by_refund_date().alias("refunds_usd"),
        ratio(cumulative_refunds, total_refunds).alias("cumulative_share"),
    )


def product_refund_trend(
    fact_refunds: DataFrame, products: DataFrame, grain: str = "month"
) -> DataFrame:
    """Return refunds per product and payment period; the period column is ``<grain>_start``."""
    period_col = f"{grain}_start"
    refund_period = period_start("refund_date", grain).alias(period_col)
    totals = refund_totals(fact_refunds, "product_id", refund_period)
    return roll_up_by_product_name(totals, products, period_col).select(
        "product_name",
        period_col,
        "refund_events",
        measures.refunds_by_refund_date().alias("refund_amount_usd"),
    )


def product_refund_rates(fact_order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's item refund rate and its share of the total refund amount."""
    rates = checkpoint(
        roll_up_by_product_name(
            item_totals(fact_order_items, "product_id"), products
        ).select(
            "product_name",
            "items_sold",
            "refunded_items",
            _refund_rate(),
            cast_money("item_refunds_usd").alias("refund_amount_usd"),
        )
    )
    total_refund_amount = grand_total(rates, F.sum("refund_amount_usd"))
    return rates.withColumn(
        "refund_share", ratio("refund_amount_usd", total_refund_amount)
    )


def refund_rate_by_sale_period(
    fact_order_items: DataFrame,
    products: DataFrame,
    grains: Sequence[str] = REPORT_GRAINS,
) -> DataFrame:
    """Return each product's refund rate by the period in which its items were sold."""
    sale_period = period_start(
        "order_date", "day" if "day" in grains else "month"
    ).alias("sold_in")
    totals = with_product_name(
        item_totals(fact_order_items, "product_id", sale_period), products
    )
    return roll_up_by_period(totals, "sold_in", grains, "product_name").select(
        "product_name",
        "grain",
        "period_start",
        "items_sold",
        "refunded_items",
        _refund_rate(),
    )


def refund_spikes(
    fact_order_items: DataFrame,
    products: DataFrame,
    factor: int = 2,
    min_refunded_items: int = 3,
) -> DataFrame:
    """Return sale months in which a product's refund rate is at least ``factor`` times its baseline.

    The baseline is the product's pooled rate across all its other months, so a product sold in
    only one month never has a spike.
    """
    totals = item_totals(fact_order_items, "product_id", month_start("order_date"))
    product_window = Window.partitionBy("product_name")

    def sum_other_months(column: str) -> Column:
        return (F.sum(column).over(product_window) - col(column)).cast("decimal(19,0)")

    # Cross-multiply as decimals so that a rate exactly at the threshold is not lost to rounding.
    is_spike = (
        col("other_items") * col("refunded_items")
        >= col("other_refunded") * col("items_sold") * factor
    )
    return (
        roll_up_by_product_name(totals, products, "month_start")
        .withColumn("other_items", sum_other_months("items_sold"))
        .withColumn("other_refunded", sum_other_months("refunded_items"))
        .filter(
            (col("refunded_items") >= min_refunded_items) & (col("other_items") > 0)
        )
        .filter(is_spike)
        .select(
            "product_name",
            "month_start",
            "items_sold",
            "refunded_items",
            _refund_rate(),
            ratio("other_refunded", "other_items").alias("baseline_rate"),
        )
    )
