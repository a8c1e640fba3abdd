"""Registry of jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from seismart.plans import (
    audits,
    cube,
    graphs,
    ingestion,
    learning,
    maintenance,
    mappings,
    publishing,
    reports,
    star_schema,
    streams,
)

_MODULES = (
    ingestion,
    star_schema,
    maintenance,
    cube,
    reports,
    audits,
    mappings,
    publishing,
    graphs,
    streams,
    learning,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
