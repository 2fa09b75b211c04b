"""Train models on data before a cutoff date and compare later predictions with actual outcomes.

A fitted model is saved to ``model_path``, which must not exist yet, or else to a scratch folder.
Each query's reference SQL returns the ground truth or a baseline that the model must outperform.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import add_ons, demand
from tillbook.models import conversion_propensity as conversion
from tillbook.models import refund_risk as risk
from tillbook.plans.star_schema import open_star
from tillbook.sources.scratch import checkpoint, create_scratch_folder
from tillbook.sources.tables import open_tables

_CUT_OFF = date(2024, 10, 1)


def conversion_propensity(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = _CUT_OFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predict each holdout session's conversion probability from features known at landing."""
    tables = open_tables(spark, data_dir)
    model = conversion.fit(tables, before=cut_off)
    model.save(model_path or f"{create_scratch_folder(spark, 'conversion')}/model")
    return conversion.score(tables, model, since=cut_off)


CONVERSION_BY_DEVICE_SQL = f"""
SELECT website_session_id, bought,
       coalesce(avg(bought) FILTER (created_at < '{_CUT_OFF}') OVER (PARTITION BY device_type), 0)
FROM (SELECT *, (website_session_id IN (SELECT website_session_id FROM shop_orders))::INT AS bought
      FROM website_sessions)
QUALIFY created_at >= '{_CUT_OFF}'
"""


def refund_risk(
    spark: SparkSession,
    data_dir: str,
    learn_before: date = date(2024, 8, 1),
    score_from: date = _CUT_OFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the probability that each holdout item is refunded within 60 days.

    Training data ends two months before scoring starts, so every training label is final by then.
    """
    tables = open_tables(spark, data_dir)
    model = risk.fit(tables, before=learn_before)
    model.save(model_path or f"{create_scratch_folder(spark, 'refund-risk')}/model")
    return risk.score(tables, model, since=score_from)


REFUND_LABELS_SQL = f"""
SELECT order_item_id,
       EXISTS (FROM order_item_refunds r WHERE r.order_item_id = i.order_item_id
               AND r.created_at < o.created_at + INTERVAL 60 DAY)::INT
FROM order_items i JOIN shop_orders o USING (order_id) WHERE o.created_at >= '{_CUT_OFF}'
"""


def product_demand_forecast(
    spark: SparkSession, data_dir: str, first_month: date = _CUT_OFF, months: int = 3
) -> DataFrame:
    """Return forecast and actual units per product and month for inventory planning."""
    star = open_star(spark, data_dir)
    units = checkpoint(demand.monthly_units(star.fact_order_items, star.dim_product))
    return demand.with_actual_units(
        demand.forecast_demand(units, first_month, months), units
    )


_WITH_SOLD = """
WITH sold AS (
    SELECT order_id, product_id, is_primary_item, date_trunc('month', o.created_at)::DATE AS sold_in
    FROM order_items JOIN shop_orders o USING (order_id) SEMI JOIN products USING (product_id)
)"""

FLAT_FORECAST_SQL = f"""{_WITH_SOLD}
SELECT product_id, month_start, count(*) FILTER (sold_in = month_start),
       count(*) FILTER (date_diff('month', sold_in, DATE '{_CUT_OFF}') BETWEEN 1 AND 3) / 3
FROM (SELECT *, (DATE '{_CUT_OFF}' + to_months(unnest([0, 1, 2])))::DATE AS month_start FROM sold)
GROUP BY product_id, month_start HAVING min(sold_in) < '{_CUT_OFF}'
"""


def add_on_recommendations(
    spark: SparkSession, data_dir: str, cut_off: date = _CUT_OFF
) -> DataFrame:
    """Recommend the top three add-ons for each product, based on orders before the cutoff."""
    star = open_star(spark, data_dir)
    return add_ons.recommend_add_ons(
        star.fact_order_items, star.dim_product, before=cut_off
    )


ADD_ON_CASES_SQL = f"""{_WITH_SOLD}
SELECT DISTINCT order_id, lead.product_id, extra.product_id, lead.sold_in >= '{_CUT_OFF}'
FROM sold lead JOIN sold extra USING (order_id)
WHERE lead.is_primary_item > extra.is_primary_item AND lead.product_id <> extra.product_id"""
