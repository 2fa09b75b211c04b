"""Headline metrics for the four dashboard pages, each broken down by one label and in total."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from tillbook.frames import union_all
from tillbook.functions import labels, measures
from tillbook.operators import totals
from tillbook.operators.star import Star


def _build_page_metrics(
    page_name: str, label_totals: DataFrame, *metrics: Column
) -> DataFrame:
    df = union_all(
        [label_totals.filter(isnotnull("label")), totals.roll_up(label_totals)]
    )
    return df.select(lit(page_name).alias("page"), "label", *metrics)


def page_summaries(star: Star) -> DataFrame:
    """Return one row per page and label, plus a total row per page with a null label.

    The overview is grouped by device, the marketing page by traffic source, and the product and
    refund pages by product name. Sales of unknown products are included in the totals only.
    """

    def roll_up_by_product_name(product_totals: DataFrame) -> DataFrame:
        named_totals = product_totals.join(star.dim_product, "product_id", "left")
        return totals.roll_up(named_totals, col("product_name").alias("label"))

    overview = _build_page_metrics(
        "overview",
        totals.order_totals(star.fact_orders, col("device_type").alias("label")),
        measures.total_orders(),
        measures.gross_revenue(),
        measures.net_revenue(),
        measures.average_order_value(),
    )
    product = _build_page_metrics(
        "product",
        roll_up_by_product_name(
            totals.item_totals(star.fact_order_items, "product_id")
        ),
        measures.items_sold(),
        measures.product_gross_revenue().alias("gross_revenue_usd"),
        measures.product_margin().alias("gross_margin_usd"),
        measures.item_refund_rate().alias("return_rate"),
    )
    marketing = _build_page_metrics(
        "marketing",
        totals.session_totals(
            star.fact_sessions, labels.traffic_source().alias("label")
        ),
        measures.total_sessions(),
        measures.converted_sessions(),
        measures.conversion_rate(),
        measures.bounce_rate(),
    )
    refund = _build_page_metrics(
        "refund",
        roll_up_by_product_name(totals.refund_totals(star.fact_refunds, "product_id")),
        measures.refund_events(),
        measures.refunds_by_refund_date().alias("refund_amount_usd"),
    )
    return union_all([overview, product, marketing, refund])
