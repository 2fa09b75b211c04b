"""Display labels for items and sessions in reports."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

# A session without UTM tags may still come from a search engine, so it is not labeled "direct".
NO_UTM = "No UTM"


def item_type() -> Column:
    """Label an item ``Primary`` or ``Add-on`` based on ``is_primary_item``."""
    return (
        when(col("is_primary_item"), "Primary").otherwise("Add-on").alias("item_type")
    )


def visitor_type() -> Column:
    """Label a session ``Repeat`` or ``New`` based on the source ``is_repeat_session`` flag."""
    return (
        when(col("is_repeat_session"), "Repeat").otherwise("New").alias("visitor_type")
    )


def traffic_source() -> Column:
    """Return ``utm_source``, or ``No UTM`` if it is null."""
    return coalesce("utm_source", lit(NO_UTM)).alias("traffic_source")


def campaign() -> Column:
    """Return ``utm_campaign``, or ``No UTM`` if it is null."""
    return coalesce("utm_campaign", lit(NO_UTM)).alias("campaign")


def item_labels() -> dict[str, Column]:
    """Return all label columns of the item fact table, for ``withColumns``."""
    return {"item_type": item_type()}


def session_labels() -> dict[str, Column]:
    """Return all label columns of the session fact table, for ``withColumns``."""
    return {
        "visitor_type": visitor_type(),
        "traffic_source": traffic_source(),
        "campaign": campaign(),
    }
