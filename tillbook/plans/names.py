"""Persistent catalog views that track the latest version of published tables.

A store records which catalog databases expose its tables. Each job that publishes to the store
updates their views once the new version is committed, so readers never need to re-register them.
"""

from tillbook.sources.files import escape_glob
from tillbook.sources.store import Change, Store

_DATABASES = "databases"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def register_database(change: Change, database: str | None) -> None:
    """Register ``database`` to expose the store's tables as views from this version onward."""
    if database:
        change.notes[_DATABASES] = sorted({*change.notes.get(_DATABASES, []), database})


def update_catalog(store: Store) -> None:
    """Create or replace views over the store's current tables in every registered database."""
    for database in map(_quote_identifier, store.notes.get(_DATABASES, [])):
        store.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for name in store.names:
            dtypes = store.read(name).dtypes
            columns = ", ".join(column for column, _ in dtypes)
            null_columns = ", ".join(
                f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in dtypes
            )
            selects = [
                f"SELECT {columns} FROM parquet.{_quote_identifier(escape_glob(folder))}"
                for folder in store.locations(name)
            ]
            view_query = " UNION ALL ".join(selects) or f"SELECT {null_columns} LIMIT 0"
            store.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {view_query}")
