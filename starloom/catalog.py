"""The ready-made queries: functions of a session and a folder of source tables.

They are the public functions of each package's `queries` module. A query `name` may have a file
`sql/name.sql` beside it that states the same result in plain SQL. Those files are written for
DuckDB, favour clarity over speed, and are what the tests compare the queries with.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "history",
    "quality",
    "reports",
    "baskets",
    "reviews",
    "models",
    "steps",
)


def discover_queries() -> dict[str, Query]:
    """All ready-made queries by name."""
    modules = [import_module(f"starloom.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """The SQL that states the query's result, or None where SQL cannot state it."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
