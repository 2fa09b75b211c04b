"""Predict a session's conversion probability from features available at landing time."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.functions.dates import day_start
from tillbook.models import event_rate
from tillbook.operators.star import Star
from tillbook.sources.tables import Tables

FEATURES = (
    "is_repeat_session",
    "device_type",
    "utm_source",
    "utm_campaign",
    "utm_content",
    "http_referer",
    "landing_page",
)

# Conversion rates drift as the site changes, so recent months get the most weight.
_HALF_LIFE_DAYS = 180


def fit(tables: Tables, before: date) -> PipelineModel:
    """Train on the sessions, pageviews and orders created earlier than ``before``.

    Persist the model with its ``save`` method and reload it with ``PipelineModel.load``.
    """
    training_tables = Tables(
        lambda table: tables[table].filter(col("created_at") < day_start(before))
    )
    history = Star(training_tables).fact_sessions
    return event_rate.fit(
        history, FEATURES, "is_converted", "session_date", _HALF_LIFE_DAYS
    )


def score(tables: Tables, model: PipelineModel, since: date) -> DataFrame:
    """Return sessions on or after ``since`` with their current label and probability ``score``."""
    sessions = Star(tables).fact_sessions.filter(col("session_date") >= since)
    scored = event_rate.with_score(sessions, model)
    return scored.select("website_session_id", "is_converted", "score")
