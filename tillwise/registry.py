"""Registry of named queries: the public functions in each package's ``queries`` module.

Each query takes a SparkSession and a directory of tables and returns a DataFrame.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "cleaning",
    "sources",
    "sales",
    "customers",
    "segments",
    "cohorts",
    "churn",
    "campaigns",
    "baskets",
    "synthesis",
    "feeds",
    "streaming",
    "models",
    "plans",
)


def get_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = [import_module(f"tillwise.{package}.queries") for package in PACKAGES]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
