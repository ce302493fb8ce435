"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries never modify ``data_dir``: those that run a job use a store in the scratch directory.

Each ``*_SQL`` constant is the DuckDB reference implementation of the query above it, over views
named after the tables. The test suite checks each query's output against its reference SQL.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "intake",
    "portfolio",
    "risk_factors",
    "modelling",
    "validation",
    "upkeep",
    "trends",
    "streams",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries (the public functions of the topic modules), keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
