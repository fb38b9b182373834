"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from skyledger.queries import (
    climate,
    coverage,
    inventory,
    loading,
    models,
    quality,
    rainfall,
    spatial,
    stations,
    streams,
    summaries,
    temperature,
)

_TOPIC_MODULES = (
    loading,
    stations,
    inventory,
    coverage,
    quality,
    temperature,
    climate,
    rainfall,
    spatial,
    summaries,
    models,
    streams,
)


class Query(NamedTuple):
    """A query function and its equivalent SQL statement, if one exists."""

    run: Callable[..., DataFrame]
    sql: str | None


def catalog() -> dict[str, Query]:
    """Return a `Query` for each public function in the topic modules, keyed by name."""
    return {
        name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in _TOPIC_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
