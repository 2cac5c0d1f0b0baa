"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lexitally.plans import (
    counts,
    estimates,
    graphs,
    indexes,
    keywords,
    learning,
    phrases,
    profiles,
    rankings,
    search,
    trends,
    updates,
)

_QUERY_MODULES = [
    counts,
    rankings,
    indexes,
    updates,
    search,
    profiles,
    trends,
    keywords,
    phrases,
    estimates,
    graphs,
    learning,
]


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions by name; each takes `(spark, tables_dir)`."""
    return {
        name: func
        for module in _QUERY_MODULES
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if inspect.getmodule(func) is module and not name.startswith("_")
    }
