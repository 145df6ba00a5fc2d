"""Job registry. Each job is available as `JOBS[name]` or as an attribute of this module.

A job is a public function whose first two parameters are `spark` and `data_dir`.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from camtally import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in `module`, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = {
    name: job
    for package in (plans, streaming)
    for module_info in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    for name, job in discover_jobs(importlib.import_module(module_info.name)).items()
}


def __getattr__(name: str) -> Job:
    if name not in JOBS:
        raise AttributeError(f"there is no job named {name!r}")
    return JOBS[name]
