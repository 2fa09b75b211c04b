"""Predict the probability that an item is refunded within 60 days, from item and order features."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, greatest, lit, log2

from tillbook.functions.dates import to_calendar_date
from tillbook.functions.rules import false_if_null
from tillbook.models import event_rate
from tillbook.operators.star import aggregate_refunds
from tillbook.sources.tables import Tables

# Products with no history are scored on the remaining features alone.
FEATURES = ("product_id", "is_primary_item", "price_band", "is_multi_item_order")
LABEL = "is_refunded_60d"

# Refund rates change slowly, but the effect of a faulty batch should decay within a year or two.
_HALF_LIFE_DAYS = 365


def _build_labelled_examples(tables: Tables) -> DataFrame:
    """Return the items that have a matching order, with feature and label columns.

    The label is 1 if a refund of any amount is dated less than 60 days after the order.
    """
    orders = tables.orders.select(
        "order_id",
        to_calendar_date("created_at").alias("order_date"),
        (col("created_at") + expr("INTERVAL 60 DAYS")).alias("deadline"),
        (col("items_purchased") > 1).alias("is_multi_item_order"),
    )
    return (
        tables.items.join(orders, "order_id")
        .join(
            aggregate_refunds(tables.refunds, "order_item_id"), "order_item_id", "left"
        )
        .withColumn("price_band", floor(log2(greatest("price_usd", lit(1)))))
        .withColumn(
            LABEL, false_if_null(col("first_refund_at") < col("deadline")).cast("int")
        )
    )


def fit(tables: Tables, before: date) -> PipelineModel:
    """Train on items ordered earlier than ``before``, which should be at least 60 days ago.

    Persist the model with its ``save`` method and reload it with ``PipelineModel.load``.
    """
    history = _build_labelled_examples(tables).filter(col("order_date") < before)
    return event_rate.fit(history, FEATURES, LABEL, "order_date", _HALF_LIFE_DAYS)


def score(tables: Tables, model: PipelineModel, since: date) -> DataFrame:
    """Return items ordered on or after ``since`` with their current label and probability ``score``."""
    items = _build_labelled_examples(tables).filter(col("order_date") >= since)
    return event_rate.with_score(items, model).select("order_item_id", LABEL, "score")
