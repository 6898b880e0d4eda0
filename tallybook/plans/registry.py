"""Registry of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallybook.plans import (
    changes,
    forecasts,
    interteam,
    inventory,
    ledger,
    metric_cells,
    orders,
    reconciliation,
    steps,
    wal,
)

_MODULES = (
    orders,
    ledger,
    interteam,
    metric_cells,
    reconciliation,
    changes,
    wal,
    inventory,
    forecasts,
    steps,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
