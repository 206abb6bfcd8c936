"""Registry of the jobs and reports that run on a directory of tables, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_JOB_PACKAGES = (
    "touchline.plans",
    "touchline.streaming",
    "touchline.reports",
    "touchline.models",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions in the job packages whose first two parameters are ``spark`` and ``data_dir``."""
    jobs = {}
    for package in _JOB_PACKAGES:
        for module_info in pkgutil.iter_modules(
            importlib.import_module(package).__path__, f"{package}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if (
                    has_job_signature
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return jobs
