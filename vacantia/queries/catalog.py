"""Look up predefined queries and their reference SQL by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from vacantia.queries import (
    cleaning,
    curation,
    dashboard,
    files,
    filters,
    market,
    pages,
    predictions,
    sightings,
    skills,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    pages,
    files,
    cleaning,
    curation,
    sightings,
    dashboard,
    market,
    filters,
    skills,
    predictions,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a query module, excluding imported ones."""
    return {
        name: query
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
