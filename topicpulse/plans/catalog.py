"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from topicpulse.plans import (
    audits,
    dashboards,
    estimates,
    feed,
    insights,
    learning,
    posts,
    streams,
    summaries,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    feed,
    posts,
    summaries,
    dashboards,
    streams,
    audits,
    insights,
    estimates,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by function name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
