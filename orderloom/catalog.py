"""Look up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "forecasting",
    "incremental",
    "learning",
    "operators",
    "plans",
    "quality",
    "reports",
    "sources",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the sales packages' `queries` modules."""
    modules = [
        import_module(f"{__package__}.{package}.queries") for package in _PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
