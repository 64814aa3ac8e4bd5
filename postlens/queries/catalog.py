"""Query lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from postlens.queries import (
    charts,
    communities,
    entities,
    feeds,
    jobs,
    predictions,
    streams,
    text,
    topics,
    vocabulary,
)

QUERY_MODULES = (
    jobs,
    feeds,
    text,
    entities,
    vocabulary,
    communities,
    charts,
    topics,
    predictions,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `QUERY_MODULES`, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
