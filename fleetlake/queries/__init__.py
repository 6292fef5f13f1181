"""Predefined queries: functions that take a SparkSession and a directory of input tables.

Queries that write tables use a scratch lake, so they can run on real data without modifying a
production lake. Most have an adjacent ``.sql`` file of the same name that defines the equivalent
result in DuckDB.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return this package's public functions that take ``(spark, data_dir)``, keyed by name."""
    modules = (
        import_module(info.name)
        for info in pkgutil.walk_packages(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
