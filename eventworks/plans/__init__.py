"""Predefined queries that run the library on a directory of recorded tables.

Every public query function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a streaming job or
write a table use scratch space under ``spark.checkpoint.dir`` and return the output read back from there.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventworks.plans import (
    diagnostics,
    files,
    fits,
    history,
    live_totals,
    payloads,
    synthesis,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    return {
        name: function
        for module in (
            live_totals,
            synthesis,
            payloads,
            files,
            history,
            diagnostics,
            fits,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
