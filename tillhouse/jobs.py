"""Discovers warehouse jobs: public functions whose first parameters are `spark` and `source_dir`."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "anomalies",
    "cohorts",
    "customers",
    "forecasting",
    "ingest",
    "learning",
    "plans",
    "products",
    "quality",
    "sales",
    "sketches",
    "streaming",
)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, ordered by module."""
    jobs = {}
    for package in (import_module(f"{__package__}.{name}") for name in JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs |= get_module_jobs(import_module(module.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in `module`, keyed by name."""
    members = vars(module).items()
    return {
        name: m for name, m in members if _is_job(m) and m.__module__ == module.__name__
    }


def summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "source_dir"]
