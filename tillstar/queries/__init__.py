"""Predefined queries over a directory of Parquet tables. Each takes ``(spark, data_dir)``.

Jobs that write output use a new path under the session's checkpoint directory and never modify
``data_dir``. Where a result can be expressed in SQL, a ``*_SQL`` constant next to the query holds
the DuckDB equivalent, over views named after the tables. The tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_HELPER_MODULES = ("inputs", "sql_text")


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by function name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        if module_info.name in _HELPER_MODULES:
            continue
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_public and "data_dir" in inspect.signature(function).parameters:
                queries[name] = function
    return queries
