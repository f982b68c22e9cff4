"""Discover the named queries and look up their reference SQL."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse import plans

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all ``(spark, data_dir)`` functions defined in this package's query modules, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if module.name != "inputs"
    ]
    return {
        name: function
        for module in (
            importlib.import_module(f"{plans.__name__}.{name}") for name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and inspect.getfullargspec(function).args[:2] == ["spark", "data_dir"]
    }


def get_query_sql(query: Query) -> str | None:
    """Return the query's ``<NAME>_SQL`` constant, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
