"""Look up the batch jobs by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

JOB_MODULES = (
    "study",
    "description",
    "ingestion",
    "corrections",
    "profiling",
    "success_rates",
    "purchases",
    "features",
    "sampling",
    "tree_fitting",
    "training",
    "stored_model",
    "tuning_archive",
    "routing",
    "evaluation",
    "oversight",
)


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    modules = (importlib.import_module(f"{__package__}.{name}") for name in JOB_MODULES)
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``module`` whose first parameters are ``spark`` and ``data_dir``."""
    jobs = {}
    for name, member in vars(module).items():
        is_public_function = (
            inspect.isfunction(member)
            and member.__module__ == module.__name__
            and not name.startswith("_")
        )
        if is_public_function and list(inspect.signature(member).parameters)[:2] == [
            "spark",
            "data_dir",
        ]:
            jobs[name] = member
    return jobs


def accepts_parameter(job: Callable[..., DataFrame], parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters
