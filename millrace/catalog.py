"""Catalog of built-in queries and the DuckDB reference SQL that defines their expected results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from datetime import datetime
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.snapshot import AS_OF, Data

Query = Callable[[SparkSession, Data], DataFrame]

PACKAGES = ("streaming", "plans", "topic", "reports", "condition", "models")
# An include directive in a SQL file is replaced with the contents of the named file.
INCLUDE = re.compile(r"^-- include (\S+)\n", re.MULTILINE)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"millrace.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }


def default_time_arguments(query: Query, as_of: datetime) -> dict[str, datetime]:
    """Return the datetime defaults of ``query``, shifted for data ending at ``as_of`` (midnight)."""
    return {
        name: parameter.default + (as_of - AS_OF)
        for name, parameter in inspect.signature(query).parameters.items()
        if isinstance(parameter.default, datetime)
    }


def load_query_sql(query: Query) -> str | None:
    """Load the SQL file named after ``query`` from its package's ``sql`` directory, if it exists.

    The SQL expects each snapshot table to be registered as a view of the same name.
    """
    package = query.__module__.rpartition(".")[0].rpartition(".")[2]
    path = f"{package}/sql/{query.__name__}.sql"
    return (
        _read_sql(path)
        if resources.files("millrace").joinpath(path).is_file()
        else None
    )


def _read_sql(path: str) -> str:
    text = resources.files("millrace").joinpath(path).read_text(encoding="utf-8")
    return INCLUDE.sub(lambda match: _read_sql(match[1]), text)
