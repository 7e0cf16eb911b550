"""Discovery of the jobs and reports that run on a folder of feed tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = ("plans", "quality", "analytics", "models", "streaming")


def discover_queries(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions of a package's ``queries`` module."""
    module = import_module(f"goalmouth.{package}.queries")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs and reports, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in discover_queries(package).items()
    }
