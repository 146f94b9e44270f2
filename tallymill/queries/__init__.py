"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that write data use a new directory under the session's shared scratch directory.
A ``*_SQL`` constant next to a query holds the equivalent DuckDB SQL, used by the tests.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    module_names = (
        info.name for info in pkgutil.iter_modules(__path__) if info.name != "inputs"
    )
    modules = [importlib.import_module(f"{__name__}.{name}") for name in module_names]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
