"""Look up plans and their reference SQL queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from shoptrail.plans import (
    ads,
    categories,
    fraud,
    pages,
    predictions,
    products,
    streams,
    visitors,
    warehouse,
)

_MODULES = (
    warehouse,
    categories,
    pages,
    visitors,
    products,
    ads,
    fraud,
    streams,
    predictions,
)
_SQL = resources.files("shoptrail.plans") / "sql"
_SHARED_VIEWS = "shared_views.sql"


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def with_shared_views(query: str) -> str:
    """Prepend the view definitions in `sql/shared_views.sql` to a DuckDB query."""
    return f"{(_SQL / _SHARED_VIEWS).read_text('utf-8')}SELECT * FROM (\n{query})"


def sql_statements() -> dict[str, str]:
    """Map each plan that has a SQL file to the DuckDB query computing its exact result from the input tables."""
    files = {name: _SQL / f"{name}.sql" for name in all_plans()}
    return {
        name: with_shared_views(file.read_text("utf-8"))
        for name, file in files.items()
        if file.is_file()
    }
