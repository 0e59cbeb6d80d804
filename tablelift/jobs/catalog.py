"""Catalog of jobs keyed by name, used by the CLI."""

import inspect

from tablelift.jobs import (
    audits,
    defaults,
    groups,
    migration,
    orders,
    registry,
    repairs,
    steps,
    transfers,
    upgrades,
    views,
)

_MODULES = (
    migration,
    steps,
    upgrades,
    audits,
    registry,
    defaults,
    views,
    groups,
    repairs,
    orders,
    transfers,
)

JOBS = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
