"""Discover the jobs in this package and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from skyledger import plans, streaming

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module whose first parameters are ``(spark, data_dir)``."""
    jobs = {}
    for name, member in vars(module).items():
        is_public = (
            inspect.isfunction(member)
            and member.__module__ == module.__name__
            and name[0] != "_"
        )
        if is_public and list(inspect.signature(member).parameters)[:2] == [
            "spark",
            "data_dir",
        ]:
            jobs[name] = member
    return jobs


def discover_jobs() -> dict[str, Job]:
    """Collect the jobs from all modules in ``plans`` and ``streaming``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB query over the input tables that reproduces a job with default parameters, if one exists."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
