"""Registry of the built-in queries from all packages, keyed by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "sources",
    "profiling",
    "quality",
    "analysis",
    "vendors",
    "models",
    "jobs",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of every ``queries`` module; each reads a data directory."""
    modules = [
        importlib.import_module(f"tenderlens.{package}.queries") for package in PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
