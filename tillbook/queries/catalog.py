"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillbook.queries import (
    anomalies,
    baskets,
    customers,
    estimates,
    journeys,
    measures,
    predictions,
    products,
    publishing,
    quality,
    refunds,
    sales,
    star,
    traffic,
    validation,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    validation,
    quality,
    anomalies,
    star,
    publishing,
    sales,
    products,
    baskets,
    traffic,
    journeys,
    refunds,
    customers,
    measures,
    estimates,
    predictions,
)


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """Return all ready-to-run queries, keyed by name."""
    return discover_queries(*_MODULES)


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query with its default arguments, if defined."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
