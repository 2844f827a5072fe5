"""Registry of queries by name, with their reference SQL where available.

A query is a function of ``(spark, data_dir)`` in a package's ``queries`` module. Its optional reference SQL is
``sql/<name>.sql`` in the same package, written for DuckDB over views named after the tables. Tests compare the results.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "ingestion",
    "models",
    "plans",
    "quality",
    "analytics",
    "incremental",
    "monitoring",
    "streaming",
    "learning",
)

# A directive such as "-- include: models/current_records" is replaced with the named SQL file from that package.
_INCLUDE = re.compile(r"^-- include: (\w+)/(\w+)$", re.MULTILINE)


def all_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, in definition order."""
    modules = (import_module(f"millwright.{package}.queries") for package in PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_statement(query: Query) -> str | None:
    """Return a query's equivalent SQL with includes expanded, or None if it has none."""
    module_match = re.fullmatch(r"millwright\.(\w+)\.queries", query.__module__)
    return module_match and _read_sql(module_match[1], query.__name__)


def _read_sql(package: str, name: str) -> str | None:
    sql_file = resources.files("millwright") / package / "sql" / f"{name}.sql"
    if not sql_file.is_file():
        return None
    return _INCLUDE.sub(
        lambda match: _read_sql(*match.groups()).rstrip(),
        sql_file.read_text(encoding="utf-8"),
    )
