"""Registry of named queries: functions from a SparkSession and data directory to a DataFrame."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "ledger",
    "features",
    "churn",
    "retrieval",
    "ranking",
    "serving",
    "evaluation",
    "streaming",
    "plans",
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each area's ``queries`` module, keyed by name."""
    modules = [importlib.import_module(f"lapsewatch.{area}.queries") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
