"""Built-in queries over a directory of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that applies the library's operators and jobs
to the standard tables and returns a DataFrame. Queries that write files use a new directory
under ``spark.checkpoint.dir``.

Queries that can be expressed in plain SQL have an equivalent ``*_SQL`` constant in DuckDB's
dialect, over views named after the tables. Tests compare each query with its reference SQL.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction
from pkgutil import iter_modules


def catalog() -> dict[str, Callable]:
    """Return all built-in queries, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_info.name}")
        for module_info in iter_modules(__path__)
        if module_info.name != "common"
    ]
    return {
        name: query
        for module in modules
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
