"""Discover dataset jobs: public functions whose first parameters are (spark, data_dir)."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator, Mapping
from datetime import date, datetime
from typing import get_type_hints

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "ingest",
    "capture",
    "replication",
    "streaming",
    "history",
    "quality",
    "reports",
    "models",
)

_PARSERS = {
    str | None: str,
    int: int,
    int | None: int,
    bool: lambda text: {"true": True, "false": False}[text.lower()],
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def discover_jobs() -> dict[str, Job]:
    return {
        job.__name__: job
        for package in JOB_PACKAGES
        for job in _iter_package_jobs(f"boardflow.{package}")
    }


def get_job_settings(job: Job) -> dict[str, object]:
    """Return the job parameters that can be parsed from strings, with their defaults."""
    type_hints = get_type_hints(job)
    _, _, *parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if type_hints[parameter.name] in _PARSERS
    }


def accepts_database(job: Job) -> bool:
    return "database" in inspect.signature(job).parameters


def parse_settings(job: Job, raw_settings: Mapping[str, str]) -> dict[str, object]:
    defaults = get_job_settings(job)
    if unknown := raw_settings.keys() - defaults.keys():
        raise ValueError(
            f"{job.__name__} takes {sorted(defaults)}, not {sorted(unknown)}"
        )
    return {
        name: _PARSERS[get_type_hints(job)[name]](text)
        for name, text in raw_settings.items()
    }


def _iter_package_jobs(package: str) -> Iterator[Job]:
    for module_info in pkgutil.iter_modules(
        importlib.import_module(package).__path__, f"{package}."
    ):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            is_public = function.__module__ == module_info.name and not name.startswith(
                "_"
            )
            if is_public and list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                yield function
