"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pacewright.plans import (
    corrections,
    extracts,
    forecasts,
    ingest,
    media_plan,
    performance,
    portfolio,
    publications,
    scheduled,
)
from pacewright.streaming import jobs as streams

_MODULES = (
    ingest,
    corrections,
    extracts,
    media_plan,
    performance,
    forecasts,
    portfolio,
    publications,
    scheduled,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
