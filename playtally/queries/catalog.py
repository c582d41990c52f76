"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from playtally.queries import (
    attribution,
    campaigns,
    churn,
    dashboard,
    estimates,
    event_log,
    journeys,
)

QUERY_MODULES = (
    dashboard,
    event_log,
    attribution,
    churn,
    journeys,
    campaigns,
    estimates,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(modules: Iterable[ModuleType] = QUERY_MODULES) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
