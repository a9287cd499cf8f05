"""Registry of all entry points, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from feedlens.plans import (
    alerts,
    cube,
    dashboards,
    experiments,
    ingest,
    live,
    people,
    reports,
    retention,
)

_MODULES = (
    ingest,
    cube,
    reports,
    dashboards,
    retention,
    experiments,
    alerts,
    people,
    live,
)

ENTRY_POINTS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
