"""Registry of the jobs that run on a data folder, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (
    "plans.jobs",
    "sources.jobs",
    "quality.jobs",
    "reports.jobs",
    "streaming.jobs",
    "mining.jobs",
    "models.jobs",
    "steps.cleaning",
    "steps.orders",
    "steps.calendar",
    "steps.keys",
    "steps.tables",
)


def discover_jobs() -> dict[str, Job]:
    """Return every public function defined in a job module, keyed by name."""
    modules = [import_module(f"orderloom.{name}") for name in JOB_MODULES]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
