"""Catalog of named jobs that run on a warehouse export, and their SQL definitions.

Many jobs have a reference query in their package's ``sql`` folder, written in plain DuckDB SQL and
not optimised for scale. It documents the job, and the tests compare the job's output against it.
In these files, a ``{name}`` placeholder refers to the result of another SQL file.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "staging",
    "merging",
    "plans",
    "billing",
    "maintenance",
    "quality",
    "reports",
    "assurance",
    "fraud",
    "estimates",
    "learning",
    "streaming",
)

_SQL_REFERENCE_PATTERN = re.compile(r"\{([a-z_]+)\}")


def jobs() -> dict[str, Job]:
    """Return the job functions from every package's ``queries`` module, keyed by name."""
    modules = [import_module(f"airledger.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def get_sql_definition(name: str) -> str | None:
    """Return the named SQL query with its dependencies as CTEs, or None if it does not exist."""
    if _read_sql_file(name) is None:
        return None
    ctes = ", ".join(
        f"{cte} AS MATERIALIZED (\n{_read_sql_file(cte)})"
        for cte in _resolve_dependencies(name)
    )
    return _SQL_REFERENCE_PATTERN.sub(r"\1", f"WITH {ctes}\nSELECT * FROM {name}")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the names of a query and its transitive dependencies in topological order."""
    dependencies = [
        dep
        for ref in _SQL_REFERENCE_PATTERN.findall(_read_sql_file(name))
        for dep in _resolve_dependencies(ref)
    ]
    return list(dict.fromkeys([*dependencies, name]))


@cache
def _read_sql_file(name: str) -> str | None:
    candidates = (
        files("airledger") / package / "sql" / f"{name}.sql" for package in PACKAGES
    )
    return next(
        (file.read_text(encoding="utf-8") for file in candidates if file.is_file()),
        None,
    )
