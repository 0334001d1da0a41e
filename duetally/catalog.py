"""Discovery of jobs that can be run by name.

A job is any public function that takes spark and data_dir first and returns a DataFrame.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from duetally import models, plans, streaming


def discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in a module, keyed by name."""
    jobs_by_name = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        signature = inspect.signature(function)
        is_local_public = (
            function.__module__ == module.__name__ and not name.startswith("_")
        )
        has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
        if (
            is_local_public
            and has_job_params
            and signature.return_annotation is DataFrame
        ):
            jobs_by_name[name] = function
    return jobs_by_name


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all ledger jobs, keyed by name in alphabetical order."""
    jobs_by_name = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs_by_name |= discover_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs_by_name.items()))
