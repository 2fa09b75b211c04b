"""Ingest raw pageviews into a typed table, deduplicated by key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, least, struct, when
from pyspark.sql.streaming import StreamingQuery

from tillbook.incremental.merge import merge_into, read_merged, stored
from tillbook.operators.conversion import cast_to_schema
from tillbook.schema import EXPORT_NAME_COLUMN, PAGEVIEWS
from tillbook.sources.store import Change, Store
from tillbook.streaming.runner import start_merge_query

TABLE_NAME = "pageviews"
QUARANTINE_TABLE = "quarantined_pageviews"

_MERGE_KEY = [PAGEVIEWS.key, EXPORT_NAME_COLUMN]


def _merge_batch(change: Change, raw: DataFrame) -> None:
    typed = cast_to_schema(raw.withColumn("delivered", struct("*")), PAGEVIEWS)
    change.append(QUARANTINE_TABLE, typed.filter("NOT is_valid").select("delivered.*"))

    value_columns = PAGEVIEWS.columns[1:]
    first_valid = F.min(when(col("is_valid"), struct(*value_columns)))
    deduplicated = (
        typed.groupBy(*_MERGE_KEY)
        .agg(first_valid.alias("first"))
        .filter(isnotnull("first"))
    )
    earliest = least(struct(*value_columns), struct(*map(stored, value_columns)))
    when_matched = {column: earliest[column] for column in value_columns}
    merge_into(
        change,
        TABLE_NAME,
        deduplicated.select(*_MERGE_KEY, "first.*"),
        _MERGE_KEY,
        when_matched,
    )


def start_pageview_ingest(
    raw: DataFrame, target: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of raw pageviews by export and id; invalid rows are quarantined unchanged.

    Among valid rows with the same key, the earliest is kept. Ties are broken by the lowest session
    id, then by the smallest URL.
    """
    return start_merge_query({"raw": raw}, target, _merge_batch, trigger_interval)


def read_pageviews(spark: SparkSession, target: str) -> DataFrame:
    """Return the typed pageviews ingested so far."""
    pageviews = read_merged(
        Store(spark, target),
        TABLE_NAME,
        PAGEVIEWS.schema.add(EXPORT_NAME_COLUMN, "string"),
    )
    return pageviews.select(EXPORT_NAME_COLUMN, *PAGEVIEWS.columns)


def read_quarantined_pageviews(spark: SparkSession, target: str) -> DataFrame:
    """Return the invalid raw pageviews received so far."""
    return read_merged(
        Store(spark, target),
        QUARANTINE_TABLE,
        PAGEVIEWS.text_schema(EXPORT_NAME_COLUMN),
    )
