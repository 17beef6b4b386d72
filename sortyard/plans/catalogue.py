"""Registry of all predefined queries, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sortyard.plans import (
    customers,
    exports,
    locations,
    messages,
    operations,
    rejections,
    steps,
    stores,
    stream_steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    exports,
    messages,
    streams,
    rejections,
    locations,
    customers,
    operations,
    stores,
    steps,
    stream_steps,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
