"""Discover plans and index them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from trailkeep.plans.audit import loads, log
from trailkeep.plans.audit import reports as audit_reports
from trailkeep.plans.encryption import people
from trailkeep.plans.learning import scoring
from trailkeep.plans.privacy import requests
from trailkeep.plans.security import assessment
from trailkeep.plans.security import reports as security_reports
from trailkeep.plans.streams import replays
from trailkeep.plans.versioning import backups, reads, updates, upkeep

_PLAN_MODULES = (
    *(reads, updates, upkeep, backups),
    *(log, loads, audit_reports),
    *(assessment, security_reports),
    people,
    requests,
    replays,
    scoring,
)


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in _PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
