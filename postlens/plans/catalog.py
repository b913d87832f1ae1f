"""Look up the predefined queries and their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postlens.plans import (
    archive,
    corpus,
    estimates,
    features,
    feed,
    maps,
    models,
    streams,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            feed,
            streams,
            archive,
            corpus,
            maps,
            words,
            estimates,
            features,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or ``None`` if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
