"""Spark SQL access to the six loaded tables and the star schema."""

from collections.abc import Mapping
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.star import RELATIONS, Star
from tillbook.schema import TABLES
from tillbook.sources.store import Store
from tillbook.sources.tables import find_existing_tables, open_tables

# Temporary views are session-scoped, so jobs on other threads may replace them concurrently.
_views_lock = RLock()


def register_views(relations: Mapping[str, DataFrame]) -> None:
    """Register the relations as temporary views in this session. Idempotent."""
    with _views_lock:
        for name, df in relations.items():
            df.createOrReplaceTempView(name)


def load_relations(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Return a folder's unfiltered loaded tables, plus the dimension and fact tables.

    Dimensions and facts are read from the folder if it is a published star schema. Otherwise they
    are derived from the loaded tables, so they are available even if the quality gate failed.
    """
    tables = open_tables(spark, folder)
    existing_tables = find_existing_tables(spark, folder)
    relations = {table.name: tables[table] for table in existing_tables}
    if len(existing_tables) == len(TABLES):
        return relations | {name: Star(tables)[name] for name in RELATIONS}
    store = Store(spark, folder)
    return relations | {name: store.read(name) for name in store.names}


def run_sql(spark: SparkSession, folder: str, statement: str) -> DataFrame:
    """Register the results of :func:`load_relations` as temporary views and run a SQL statement."""
    with _views_lock:
        register_views(load_relations(spark, folder))
        return spark.sql(statement)
