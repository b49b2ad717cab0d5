"""Data jobs for an online shop: customers, orders, order lines, change feeds and landed files.

Every job takes a SparkSession and the directory containing the shop's Parquet tables, and returns a
DataFrame. Jobs that write tables create a new workspace under ``spark.checkpoint.dir``; those with
a ``work_dir`` argument resume from a previous run when given the same directory.

Where a job's result can be expressed in SQL, the constant after the job holds the equivalent DuckDB
query, and the tests compare the two.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's jobs by name: all functions that take ``spark`` and ``data_dir``."""
    module_names = [
        info.name for info in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
