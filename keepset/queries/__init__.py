"""Predefined queries over the standard data directory of :mod:`keepset.sources.catalog`.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write files also take
``output``, a directory whose previous results they overwrite; it defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules contain reference implementations in plain DuckDB
SQL, and the tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

# Default number of rows in a selection.
BUDGET = 500


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of this package's query modules, keyed by name."""
    module_names = (info.name for info in pkgutil.iter_modules(__path__))
    modules = (
        importlib.import_module(f".{n}", __name__)
        for n in module_names
        if not n.endswith("_sql")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
