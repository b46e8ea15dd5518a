"""Predefined plans over a data directory: each takes `(spark, data_dir)` and returns a DataFrame.

A plan reads the input tables, runs a job, stream or analysis on them and returns the result.
Output tables go to a new warehouse in the cluster's shared directory, so the inputs are never
modified. For results expressible in SQL, `sql/` holds an independent DuckDB version for the tests.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans import (
    audits,
    bronze,
    estimates,
    fraud,
    gold,
    learned,
    reports,
    silver,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans(module: ModuleType) -> dict[str, Plan]:
    """Return the public functions defined in `module`, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_plans_by_name() -> dict[str, Plan]:
    """Return all plans keyed by name, in layer order."""
    modules = (
        bronze,
        silver,
        gold,
        reports,
        audits,
        fraud,
        estimates,
        learned,
        streams,
    )
    return {
        name: plan
        for module in modules
        for name, plan in discover_plans(module).items()
    }
