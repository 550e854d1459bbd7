"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.queries import (
    customers,
    estimates,
    loading,
    predictions,
    quality,
    reports,
    sales,
    steps,
    streams,
)

_QUERY_MODULES = (
    reports,
    quality,
    sales,
    customers,
    estimates,
    loading,
    streams,
    predictions,
    steps,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
