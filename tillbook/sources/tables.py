"""Readers for the six shop tables, typed or raw."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook import schema
from tillbook.schema import EXPORT_NAME_COLUMN, Table
from tillbook.sources.files import FileSystem, escape_glob
from tillbook.sources.store import Store


class Tables:
    """The six shop tables. Each is opened lazily, so a job requires only those it reads."""

    def __init__(self, open_table: Callable[[Table], DataFrame]):
        self._open = cache(open_table)

    @classmethod
    def of(cls, dataframes: Mapping[str, DataFrame]) -> "Tables":
        """Wrap DataFrames from any source, keyed by table name."""
        return cls(lambda table: dataframes[table.name])

    def __getitem__(self, table: Table) -> DataFrame:
        return self._open(table)

    @property
    def products(self) -> DataFrame:
        return self[schema.PRODUCTS]

    @property
    def sessions(self) -> DataFrame:
        return self[schema.SESSIONS]

    @property
    def pageviews(self) -> DataFrame:
        return self[schema.PAGEVIEWS]

    @property
    def orders(self) -> DataFrame:
        return self[schema.ORDERS]

    @property
    def items(self) -> DataFrame:
        return self[schema.ITEMS]

    @property
    def refunds(self) -> DataFrame:
        return self[schema.REFUNDS]


def parquet_path(folder: str, name: str) -> str:
    """Return a table's path in an unversioned data folder. It may be a file or a folder."""
    return f"{folder}/{name}.parquet"


def _read_parquet(
    spark: SparkSession, folder: str, name: str, table_schema: StructType
) -> DataFrame:
    path = parquet_path(folder, name)
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"{path} is missing")
    return spark.read.schema(table_schema).parquet(escape_glob(path))


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the typed tables in ``folder``: a loaded store, or plain ``<table>.parquet`` files."""
    store = Store(spark, folder)
    if store.version:
        return Tables(lambda table: store.read(table.name))
    return Tables(lambda table: _read_parquet(spark, folder, table.name, table.schema))


def find_existing_tables(spark: SparkSession, folder: str) -> list[Table]:
    """Return the shop tables that :func:`open_tables` can find in ``folder``."""
    store = Store(spark, folder)
    fs = FileSystem(spark, folder)
    if store.version:
        return [table for table in schema.TABLES if table.name in store.names]
    return [
        table for table in schema.TABLES if fs.exists(parquet_path(folder, table.name))
    ]


def open_raw_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the ``raw_<table>.parquet`` files, with string columns and each row's export name."""
    return Tables(
        lambda table: _read_parquet(
            spark, folder, f"raw_{table.name}", table.text_schema(EXPORT_NAME_COLUMN)
        )
    )
