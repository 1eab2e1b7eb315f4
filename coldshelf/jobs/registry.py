"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from coldshelf.jobs import (
    backups,
    bucket,
    catalogs,
    configuration,
    exchange,
    relations,
    restores,
    stored_books,
    upkeep,
)

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (
    backups,
    restores,
    catalogs,
    bucket,
    upkeep,
    relations,
    stored_books,
    exchange,
    configuration,
)


def discover_jobs() -> dict[str, Job]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
