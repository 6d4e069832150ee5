"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from landloom.plans import (
    basics,
    choropleth,
    estimates,
    ingest,
    joins,
    nearby,
    neighbours,
    overlays,
    publish,
    quality,
    refresh,
    reports,
    shapes,
    standardize,
    storage,
    trips,
    updates,
    upkeep,
    web_map,
)
from landloom.streaming import cities, fixes

JOB_MODULES = (
    refresh,
    publish,
    ingest,
    standardize,
    reports,
    storage,
    choropleth,
    quality,
    shapes,
    joins,
    nearby,
    neighbours,
    overlays,
    web_map,
    updates,
    trips,
    estimates,
    cities,
    fixes,
    basics,
)


def _is_job(function: Callable) -> bool:
    """Return whether a function is public and requires exactly ``spark`` and ``data_dir``."""
    parameters = inspect.signature(function).parameters.values()
    required = [param.name for param in parameters if param.default is param.empty]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


JOBS = discover_jobs(*JOB_MODULES)

# CLI subcommands: all jobs, plus the maintenance steps that run on user-specified directories.
COMMANDS = JOBS | {
    step.__name__: step
    for step in (upkeep.audit_layer, upkeep.reload_inboxes, upkeep.harmonise_layers)
}
