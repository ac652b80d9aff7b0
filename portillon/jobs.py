"""Discovery of the jobs that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from portillon import models, plans, streaming

Job = Callable[..., DataFrame]


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required in (
        ["spark", "source_dir"],
        ["spark", "delivery_dir"],
    ) and not function.__name__.startswith("_")


def discover_jobs() -> dict[str, Job]:
    """Return public functions that require only ``spark`` and ``source_dir`` or ``delivery_dir``, keyed by name."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if function.__module__ == module_info.name and _is_job(function):
                    jobs[name] = function
    return jobs
