"""Compute the ten standard business analyses and publish them together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillbook.frames import union_all
from tillbook.operators import baskets, customers, products, refunds, sales, traffic
from tillbook.operators.star import Star
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize, work_folder
from tillbook.sources.store import Store, publish
from tillbook.sources.tables import Tables

# Each of these facts is read by three analyses, none of which uses its widest text columns.
_SHARED_FACTS = ("fact_orders", "fact_sessions")
_UNUSED_TEXT = ("http_referer", "utm_content")


def standard_analyses(tables: Tables, star: Star) -> dict[str, DataFrame]:
    """Return the ten analyses by name. Cross-sell pairs include items with no matching order."""
    return {
        "sales_kpis": sales.sales_kpis(star.fact_orders),
        "monthly_sales_growth": sales.monthly_sales_growth(star.fact_orders),
        "product_performance": products.product_performance(
            star.fact_order_items, star.dim_product
        ),
        "traffic_conversion": traffic.traffic_conversion(star.fact_sessions),
        "landing_page_performance": traffic.landing_page_performance(
            star.fact_sessions
        ),
        "repeat_vs_new": traffic.repeat_vs_new(star.fact_sessions),
        "cross_sell_pairs": baskets.cross_sell_pairs(tables.items, star.dim_product),
        "refunds_by_month": refunds.refunds_by_month(star.fact_refunds),
        "top_pages": traffic.top_pages(star.fact_pageviews),
        "top_users": customers.top_users(star.fact_orders),
    }


def run_analyses(
    spark: SparkSession, tables: Tables, target: str, star: Star | None = None
) -> Store:
    """Publish the full results of all ten analyses.

    Pass ``star`` if the star schema for these tables is already stored. Otherwise, the facts shared
    by several analyses are materialized once for this run.
    """
    if star is not None:
        return publish(spark, target, standard_analyses(tables, star))
    star = Star(tables)
    with work_folder(spark, "facts") as scratch:

        def materialize_fact(name: str) -> tuple[str, DataFrame]:
            return name, materialize(
                star[name].drop(*_UNUSED_TEXT), f"{scratch.path}/{name}"
            )

        shared_facts = dict(run_concurrently(spark, materialize_fact, _SHARED_FACTS))
        return run_analyses(spark, tables, target, star.replace(**shared_facts))


def published_row_counts(results: Store) -> DataFrame:
    """Return the row count of each published analysis."""
    return union_all(
        results.read(name).agg(
            lit(name).alias("analysis_name"), count("*").alias("row_count")
        )
        for name in results.names
    )
