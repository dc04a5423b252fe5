"""Registry of all predefined queries, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwise.queries import (
    catalog,
    listings,
    messages,
    models,
    requests,
    snapshots,
    streams,
    uploads,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        uploads,
        listings,
        messages,
        streams,
        snapshots,
        models,
        requests,
        catalog,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
