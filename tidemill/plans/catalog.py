"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tidemill.plans import (
    dashboard,
    detection,
    estimates,
    ingest,
    payments,
    quality,
    reports,
    rollups,
    sensors,
    services,
    streams,
    tables,
)

_MODULES = (
    ingest,
    detection,
    rollups,
    tables,
    reports,
    dashboard,
    streams,
    quality,
    sensors,
    services,
    payments,
    estimates,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
