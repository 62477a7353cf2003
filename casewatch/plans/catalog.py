"""Registry of named queries for the CLI and other tools that run them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from casewatch.plans import (
    collection,
    indicators,
    maintenance,
    models,
    places,
    quality,
    reports,
    series,
    severity,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    maintenance,
    series,
    indicators,
    reports,
    collection,
    quality,
    trends,
    severity,
    places,
    models,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def load_equivalent_sql(query: Query) -> str | None:
    """Load a query's equivalent DuckDB SQL, or return None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return with_shared_ctes(path.read_text("utf-8")) if path.exists() else None


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to a DuckDB statement."""
    ctes = Path(__file__).with_name("terms.sql").read_text("utf-8")
    return f"WITH\n{ctes}SELECT * FROM (\n{statement}\n)"
