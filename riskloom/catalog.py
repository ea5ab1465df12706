"""Job registry. A job is a public function defined in one of the modules below."""

import inspect

from riskloom.plans import (
    evaluation,
    evidence,
    ingestion,
    lifecycle,
    monitoring,
    preparation,
    profiling,
    regression,
    scoring,
    stages,
    trees,
    upkeep,
)
from riskloom.plans.inputs import Job
from riskloom.streaming import accounts, models

JOB_MODULES = (
    stages,
    ingestion,
    preparation,
    profiling,
    evidence,
    regression,
    trees,
    evaluation,
    scoring,
    lifecycle,
    upkeep,
    monitoring,
    accounts,
    models,
)


def jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order and then definition order."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
