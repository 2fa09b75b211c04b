"""Start streaming jobs by name, reading files from an inbox folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.schema import (
    EXPORT_NAME_COLUMN,
    ORDERS,
    PAGEVIEWS,
    REFUNDS,
    SESSIONS,
    Table,
)
from tillbook.sources.tables import Tables, open_tables
from tillbook.streaming.daily_revenue import start_daily_revenue
from tillbook.streaming.hourly_traffic import start_hourly_traffic
from tillbook.streaming.over_refunds import start_over_refund_alerts
from tillbook.streaming.pageview_ingest import start_pageview_ingest
from tillbook.streaming.runner import read_parquet_stream
from tillbook.streaming.session_facts import start_session_facts

JOB_NAMES = (
    "pageview-ingest",
    "hourly-traffic",
    "session-facts",
    "daily-revenue",
    "over-refunds",
)


def start(
    spark: SparkSession,
    job_name: str,
    inbox: str,
    target: str,
    data_dir: str | None = None,
    every: str | None = None,
    archive: str | None = None,
) -> StreamingQuery:
    """Start a job on the Parquet files that arrive in ``<inbox>/<table>``.

    Raw pageviews arrive in ``<inbox>/raw_website_pageviews``. Two jobs also join a static table
    from ``data_dir``: sessions for ``daily-revenue`` and items for ``over-refunds``. ``every`` is
    the trigger interval. Processed files stay in the inbox unless an ``archive`` folder is given.
    """

    def read_stream(table: Table) -> DataFrame:
        return read_parquet_stream(
            spark, f"{inbox}/{table.name}", table.schema, archive=archive
        )

    def open_static_tables() -> Tables:
        if data_dir is None:
            raise ValueError(
                f"The job {job_name} needs a data folder to look rows up in"
            )
        return open_tables(spark, data_dir)

    match job_name:
        case "pageview-ingest":
            folder = f"{inbox}/raw_{PAGEVIEWS.name}"
            raw = read_parquet_stream(
                spark,
                folder,
                PAGEVIEWS.text_schema(EXPORT_NAME_COLUMN),
                archive=archive,
            )
            return start_pageview_ingest(raw, target, every)
        case "hourly-traffic":
            return start_hourly_traffic(read_stream(PAGEVIEWS), target, every)
        case "session-facts":
            streams = map(read_stream, (SESSIONS, PAGEVIEWS, ORDERS))
            return start_session_facts(*streams, target, every)
        case "daily-revenue":
            streams = map(read_stream, (ORDERS, REFUNDS))
            return start_daily_revenue(
                *streams, open_static_tables().sessions, target, every
            )
        case "over-refunds":
            return start_over_refund_alerts(
                read_stream(REFUNDS), open_static_tables().items, target, every
            )
    raise ValueError(
        f"Unknown streaming job {job_name!r}; choose from {', '.join(JOB_NAMES)}"
    )
