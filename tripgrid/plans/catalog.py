"""Discovery of predefined queries by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tripgrid import plans

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_SIGNATURE = {"spark": SparkSession, "data_dir": str, "return": DataFrame}


def all_queries() -> dict[str, Query]:
    """Return all functions in this package that match the query signature, keyed by name."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name
        and function.__annotations__ == _QUERY_SIGNATURE
    }


def sql_of(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
