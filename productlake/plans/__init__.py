"""Predefined queries over a directory of feeds and an exported store.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write accept an optional ``out_dir``
and operate on a copy of the export there; it defaults to a new directory under ``spark.checkpoint.dir``.
Calling a query again with the same ``out_dir`` resumes it.
"""

from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from inspect import getmembers, isfunction
from pkgutil import iter_modules

from pyspark.sql import DataFrame

SQL_FOLDER = files(__name__) / "sql"


def load_duckdb_sql(name: str) -> str:
    """Load the DuckDB reference SQL for the named query, used to cross-check its results on small datasets."""
    return with_shared_views((SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8"))


def with_shared_views(statement: str) -> str:
    """Prepend the shared common table expressions (CTEs) to a DuckDB statement."""
    return f"{(SQL_FOLDER / 'shared_views.sql').read_text(encoding='utf-8')}SELECT * FROM (\n{statement})"


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module.name}") for module in iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
