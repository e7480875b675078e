"""Registry of all standard jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from roadtally.plans import (
    archive,
    counters,
    faults,
    fleet,
    fuel,
    ingest,
    models,
    network,
    positions,
    quality,
    replays,
    times,
    tracks,
)

_MODULES = (
    positions,
    counters,
    ingest,
    times,
    tracks,
    network,
    fuel,
    faults,
    fleet,
    quality,
    archive,
    models,
    replays,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(job).parameters)[:2] == ["spark", "tables"]
}
