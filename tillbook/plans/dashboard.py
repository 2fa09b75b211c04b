"""Refresh the BI model and the report tables for the dashboard's four pages."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.labels import item_labels, session_labels
from tillbook.operators import pages, products, refunds, sales, traffic
from tillbook.operators.slicing import Condition, slice_star
from tillbook.operators.star import RELATIONS, Star
from tillbook.plans.star_schema import cluster_for_write
from tillbook.sources.store import Store

# Builders for the headline KPIs, the per-page KPIs and each ``<page>_<chart>`` table.
REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    "headline": lambda s: sales.kpi_summary(
        s.fact_orders, s.fact_order_items, s.fact_sessions, s.fact_refunds
    ),
    "headline_by_page": pages.page_summaries,
    "overview_by_month": lambda s: sales.monthly_sales_growth(s.fact_orders),
    "overview_by_device": lambda s: sales.revenue_by_device(s.fact_orders),
    "overview_by_product": lambda s: products.product_performance(
        s.fact_order_items, s.dim_product
    ),
    "product_ranking": lambda s: products.product_mix(
        s.fact_order_items, s.dim_product
    ),
    "product_by_month": lambda s: products.product_revenue_trend(
        s.fact_order_items, s.dim_product
    ),
    "product_by_item_type": lambda s: products.item_type_split(
        s.fact_order_items, s.dim_product
    ),
    "marketing_by_source": lambda s: traffic.source_performance(s.fact_sessions),
    "marketing_by_campaign": lambda s: traffic.campaign_performance(s.fact_sessions),
    "marketing_by_device": lambda s: traffic.device_performance(s.fact_sessions),
    "refund_by_month": lambda s: refunds.refunds_by_month(s.fact_refunds),
    "refund_by_product": lambda s: refunds.product_refund_rates(
        s.fact_order_items, s.dim_product
    ),
}


def model_tables(star: Star) -> dict[str, DataFrame]:
    """Return the dimensions and all facts except pageviews, with slicer label columns added."""
    labelled_star = star.replace(
        fact_order_items=star.fact_order_items.withColumns(item_labels()),
        fact_sessions=star.fact_sessions.withColumns(session_labels()),
    )
    return {
        name: cluster_for_write(labelled_star, name)
        for name in RELATIONS
        if name != "fact_pageviews"
    }


def report(star: Star, name: str, **slicers: Condition | None) -> DataFrame:
    """Build one of ``REPORTS``, applying ``date``, ``product``, ``user`` and ``marketing`` slicers."""
    return REPORTS[name](slice_star(star, **slicers))


def refresh_dashboard(
    spark: SparkSession, star: Star, target: str, **slicers: Condition | None
) -> Store:
    """Write the model, compute the reports from it, and atomically replace the previous version.

    Slicers filter the reports, as in :func:`report`. The stored model is not filtered.
    """
    with Store(spark, target).change() as transaction:
        sliced_star = slice_star(
            Star.of(transaction.write(model_tables(star))), **slicers
        )
        transaction.write({name: build(sliced_star) for name, build in REPORTS.items()})
    return Store(spark, target)
