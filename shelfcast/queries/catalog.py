"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfcast.queries import (
    estimates,
    forecasts,
    incremental,
    kpis,
    loading,
    policy,
    quality,
    saved_forecasts,
    saved_policies,
    stock,
)

_MODULES = (
    loading,
    quality,
    kpis,
    policy,
    saved_policies,
    stock,
    saved_forecasts,
    forecasts,
    incremental,
    estimates,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
