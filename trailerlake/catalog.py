"""Discover the built-in queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trailerlake import plans

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of the batch and streaming `queries` modules, keyed by name."""
    batch_packages = [
        info.name for info in pkgutil.iter_modules(plans.__path__, "trailerlake.plans.")
    ]
    queries = {}
    for package in [*batch_packages, "trailerlake.streaming"]:
        module = importlib.import_module(f"{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries
