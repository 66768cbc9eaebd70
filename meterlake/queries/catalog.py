"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterlake.queries import (
    demand,
    dispatch,
    lake,
    models,
    network,
    quality,
    revenue,
    streams,
    summaries,
    upkeep,
)

_QUERY_MODULES = (
    lake,
    quality,
    demand,
    revenue,
    dispatch,
    upkeep,
    streams,
    summaries,
    network,
    models,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
