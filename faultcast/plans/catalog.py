"""Registry of jobs by name, and their reference SQL queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files
from types import ModuleType

from pyspark.sql import DataFrame

from faultcast.plans import (
    alarms,
    backtests,
    diagnosis,
    estimates,
    evaluation,
    features,
    ingest,
    logs,
    memory,
    prediction,
    reliability,
    service,
    streams,
    timing,
    training,
)

_JOB_MODULES = (
    backtests,
    ingest,
    logs,
    timing,
    memory,
    features,
    training,
    prediction,
    alarms,
    evaluation,
    reliability,
    service,
    diagnosis,
    estimates,
    streams,
)
_SQL_DIR = files("faultcast.plans") / "sql"


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(*_JOB_MODULES)


def load_reference_sql() -> dict[str, str]:
    """Load the DuckDB reference query for each job with an exact result.

    The queries read from views named after the source tables.
    """
    sql_paths = {name: _SQL_DIR / f"{name}.sql" for name in JOBS}
    return {
        name: with_shared_views(path.read_text(encoding="utf-8"))
        for name, path in sql_paths.items()
        if path.is_file()
    }


def with_shared_views(query: str) -> str:
    """Prepend the cleaned view definitions from ``sql/shared_views.sql`` to a DuckDB query."""
    shared_sql = (_SQL_DIR / "shared_views.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{query})"
