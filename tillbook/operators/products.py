"""Product reports over the item fact table. Products with the same name are aggregated together."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tillbook.frames import grand_total
from tillbook.functions import labels, measures
from tillbook.functions.arithmetic import cast_money, percent, ratio
from tillbook.functions.dates import period_start
from tillbook.joins import splittable
from tillbook.operators.ranking import with_rank
from tillbook.operators.totals import (
    item_totals,
    roll_up_by_product_name,
    sum_columns,
    with_product_name,
)
from tillbook.sources.scratch import checkpoint


def _revenue() -> Column:
    return measures.product_gross_revenue().alias("revenue_usd")


def _margin_rate() -> Column:
    return ratio(measures.product_margin(), "item_revenue_usd").alias(
        "gross_margin_rate"
    )


def product_kpis(fact_order_items: DataFrame) -> DataFrame:
    """Return a single row with items sold, revenue, gross margin and refund rate."""
    return item_totals(fact_order_items).select(
        "items_sold",
        _revenue(),
        measures.product_margin().alias("gross_margin_usd"),
        _margin_rate(),
        measures.item_refund_rate(),
    )


def product_performance(fact_order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Return units, distinct orders, revenue, margin and refund rate per product, highest revenue first."""
    items = splittable(with_product_name(fact_order_items, products))
    per_order = item_totals(items, "product_name", "order_id")
    net_revenue = col("item_revenue_usd") - col("item_refunds_usd")
    return (
        per_order.groupBy("product_name")
        .agg(count("*").alias("orders"), *sum_columns(per_order))
        .select(
            "product_name",
            col("items_sold").alias("units"),
            "orders",
            measures.product_gross_revenue().alias("gross_revenue_usd"),
            cast_money(net_revenue).alias("net_revenue_usd"),
            cast_money(net_revenue - col("item_cost_usd")).alias(
                "margin_after_refunds_usd"
            ),
            percent("refunded_items", "items_sold").alias("refunded_item_pct"),
        )
        .orderBy(desc("gross_revenue_usd"), "product_name")
    )


def product_mix(fact_order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products by revenue, with their revenue share, margin and share sold as add-ons."""
    product_metrics = checkpoint(
        roll_up_by_product_name(
            item_totals(fact_order_items, "product_id"), products
        ).select(
            "product_name",
            "items_sold",
            _revenue(),
            _margin_rate(),
            ratio("add_on_items", "items_sold").alias("add_on_share"),
        )
    )
    return with_rank(product_metrics, "revenue_usd", "revenue_rank").select(
        "product_name",
        "items_sold",
        "revenue_usd",
        ratio("revenue_usd", grand_total(product_metrics, F.sum("revenue_usd"))).alias(
            "revenue_share"
        ),
        "revenue_rank",
        "gross_margin_rate",
        "add_on_share",
    )


def product_revenue_trend(
    fact_order_items: DataFrame, products: DataFrame, grain: str = "month"
) -> DataFrame:
    """Return units and revenue per product and sale period; the period column is ``<grain>_start``."""
    period_col = f"{grain}_start"
    sale_period = period_start("order_date", grain).alias(period_col)
    totals = item_totals(fact_order_items, "product_id", sale_period)
    return roll_up_by_product_name(totals, products, period_col).select(
        "product_name", period_col, "items_sold", _revenue()
    )


def item_type_split(fact_order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's units and revenue, split into primary and add-on sales."""
    totals = item_totals(fact_order_items, "product_id", labels.item_type())
    product_units = F.sum("items_sold").over(Window.partitionBy("product_name"))
    return roll_up_by_product_name(totals, products, "item_type").select(
        "product_name",
        "item_type",
        col("items_sold").alias("units"),
        _revenue(),
        ratio("items_sold", product_units).alias("unit_share"),
    )
