"""Entry points for every report and job, each called as `query(spark, folder) -> DataFrame`.

The source folder holds each raw table as `<name>.parquet`. Queries that write tables use the
given `warehouse`, or a temporary one by default.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries (the public functions of this package's modules), keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
        if not module_info.ispkg
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
