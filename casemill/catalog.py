"""Job discovery. A job is a public function in ``plans`` or ``streaming`` that takes ``(spark, data_dir, ...)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from casemill import plans, streaming

Job = Callable[..., DataFrame]


def _parameters(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)


@cache
def jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, member in vars(importlib.import_module(module.name)).items():
                is_module_function = (
                    inspect.isfunction(member) and member.__module__ == module.name
                )
                if (
                    is_module_function
                    and not name.startswith("_")
                    and _parameters(member)[:2] == ["spark", "data_dir"]
                ):
                    jobs_by_name[name] = member
    return jobs_by_name


def get_job_description(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def writes_tables(job: Job) -> bool:
    return "out_dir" in _parameters(job)
