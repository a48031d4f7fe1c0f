"""Registry of named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from clicksieve.queries import (
    accounts,
    archive,
    bots,
    campaigns,
    detection,
    learning,
    live,
    logs,
    mining,
    screening,
    watchlist,
)

_QUERY_MODULES = (
    logs,
    detection,
    mining,
    archive,
    bots,
    watchlist,
    campaigns,
    accounts,
    screening,
    learning,
    live,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
