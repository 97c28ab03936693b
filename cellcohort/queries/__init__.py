"""Named queries over a study folder, each a function of ``(spark, data_dir)``.

A study folder contains the input tables from :mod:`cellcohort.schemas` as ``<name>.parquet``.
Queries that run a job write its outputs to a scratch folder; call the job directly to keep them.
The ``*_sql`` modules provide DuckDB SQL reference implementations that the tests compare against.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "store",
    "quality",
    "frequencies",
    "cohorts",
    "distributions",
    "comparisons",
    "prediction",
    "structure",
    "streams",
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
