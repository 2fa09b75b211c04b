"""Publishing the star schema for SQL and BI users."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, date_from_unix_date, lit, unix_date

from tillbook.frames import union_all
from tillbook.functions.arithmetic import cast_money, zero_if_null
from tillbook.operators.star import DATE_KEYS, RELATIONS, Star, dim_date, fact_orders
from tillbook.plans.names import register_database, update_catalog
from tillbook.sources.store import Change, Store
from tillbook.sources.tables import Tables, open_tables

# Parquet v2 delta-encodes IDs and timestamps, which is compact for sorted rows.
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "maxRecordsPerFile": 2**20,
}


def read_star(store: Store) -> Star:
    """Read the star schema from a store."""
    return Star.of(
        {name: store.read(name) for name in RELATIONS if name in store.names}
    )


def open_star(spark: SparkSession, folder: str) -> Star:
    """Open the star schema published in ``folder``, or derive it lazily from the tables there."""
    store = Store(spark, folder)
    return (
        read_star(store)
        if "fact_orders" in store.names
        else Star(open_tables(spark, folder))
    )


def cluster_for_write(star: Star, name: str) -> DataFrame:
    """Cluster a fact table by date for writing. Dimensions are returned unchanged.

    Each file covers a date range, so date filters can skip most files. Unlike partitioning by
    month, this gives evenly sized files, and the ID as secondary sort key splits skewed dates.

    Pageviews are by far the largest table and need no joins, so they are sorted within partitions
    to avoid a shuffle. Date ranges may overlap between files written by different tasks.
    """
    df = star[name]
    if name not in DATE_KEYS:
        return df
    sort = df.sortWithinPartitions if name == "fact_pageviews" else df.orderBy
    return sort(DATE_KEYS[name], df.columns[0])


def _build_date_dimension(
    tables: Tables, written_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Build the date dimension without another full scan of sessions and pageviews.

    They can extend it only with dates outside the range of orders and refunds. Their written fact
    tables retain every row and are sorted by date, so predicate pushdown skips the other dates.
    """
    sales_dates_df = dim_date(tables.orders, tables.refunds)
    epoch_day = unix_date("calendar_date")
    min_day, max_day = sales_dates_df.agg(F.min(epoch_day), F.max(epoch_day)).first()
    traffic_dates_df = union_all(
        written_tables[name].select(col(DATE_KEYS[name]).alias("created_at"))
        for name in ("fact_sessions", "fact_pageviews")
    )
    if min_day is None:
        return dim_date(traffic_dates_df)
    min_date = date_from_unix_date(lit(min_day))
    max_date = date_from_unix_date(lit(max_day))
    bounds_df = sales_dates_df.sparkSession.tvf.explode(array(min_date, max_date)).toDF(
        "created_at"
    )
    return dim_date(
        bounds_df,
        traffic_dates_df.filter(~col("created_at").between(min_date, max_date)),
    )


def write_star(change: Change, tables: Tables) -> None:
    """Write the three dimension and five fact tables, which become visible only on commit."""
    star, deferred_names = Star(tables), ("dim_date", "fact_orders")
    first_batch = {
        name: cluster_for_write(star, name)
        for name in RELATIONS
        if name not in deferred_names
    }
    written_tables = change.write(first_batch, FILE_OPTIONS)
    # fact_sessions already flags converted sessions, so only those need to be shuffled again.
    converted_sessions_df = written_tables["fact_sessions"].filter("is_converted = 1")
    star = star.replace(
        dim_date=_build_date_dimension(tables, written_tables),
        fact_orders=fact_orders(tables.orders, converted_sessions_df, tables.refunds),
    )
    change.write(
        {name: cluster_for_write(star, name) for name in deferred_names}, FILE_OPTIONS
    )


def publish_star(
    spark: SparkSession, tables: Tables, target: str, database: str | None = None
) -> Store:
    """Atomically replace the star schema in ``target``, then refresh its catalog views.

    Views are refreshed in ``database`` and in any previously registered database.
    """
    with Store(spark, target).change() as change:
        write_star(change, tables)
        register_database(change, database)
    store = Store(spark, target)
    update_catalog(store)
    return store


def control_totals(star: Star) -> DataFrame:
    """Return each relation's row count and, where applicable, its revenue and refund totals."""

    def compute_totals(name: str) -> DataFrame:
        amount_columns = [
            c
            for c in ("gross_revenue_usd", "refund_amount_usd")
            if c in star[name].columns
        ]
        return star[name].agg(
            lit(name).alias("relation_name"),
            count("*").alias("row_count"),
            *[
                cast_money(zero_if_null(F.sum(column))).alias(column)
                for column in amount_columns
            ],
        )

    return union_all(map(compute_totals, RELATIONS))
