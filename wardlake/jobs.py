"""Discover the built-in jobs: public functions whose first two parameters are `spark` and `data_dir`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from wardlake import plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return the jobs in `wardlake.plans` and `wardlake.streaming`, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                parameters = list(inspect.signature(func).parameters)
                if func.__module__ == module_info.name and parameters[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = func
    return jobs
