"""Look up jobs and their reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from dealtape.plans import (
    feeds,
    ingest,
    messages,
    models,
    monitors,
    orders,
    records,
    search,
    stores,
    trades,
)

_JOB_MODULES = (
    ingest,
    records,
    messages,
    stores,
    search,
    feeds,
    orders,
    trades,
    monitors,
    models,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def reference_sql(name: str) -> str:
    """Return a job's DuckDB reference query, which reads views named after the landed tables."""
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
