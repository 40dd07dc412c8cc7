"""Query registry. A query is a public function in a package's `queries` module."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("model", "quality", "reports", "studies", "plans", "streaming", "learning")


def all_queries() -> dict[str, Query]:
    """Return all queries in the library, keyed by name."""
    modules = (import_module(f"wardstar.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
