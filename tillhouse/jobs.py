"""Job discovery and option parsing. A job is a public function whose first parameters are `spark` and `data_dir`."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Mapping
from datetime import date
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = ("plans", "streaming", "maintenance", "audits", "analytics", "learning")

_PARSERS: dict[str, Callable[[str], object]] = {
    "str": str,
    "str | None": str,
    "int": int,
    "bool": {"true": True, "false": False}.__getitem__,
    "date": date.fromisoformat,
    "Collection[str]": lambda text: text.split(","),
    "Sequence[date]": lambda text: [date.fromisoformat(day) for day in text.split(",")],
}


@cache
def all_jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name, in package order."""
    jobs = {}
    for package in (import_module(f"tillhouse.{name}") for name in _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                parameters = list(inspect.signature(function).parameters)
                if parameters[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                    jobs[name] = function
    return jobs


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def get_option_parsers(job: Job) -> dict[str, Callable[[str], object]]:
    """Return a parser for each parameter after `spark` and `data_dir` that can be parsed from a string."""
    extra_parameters = list(inspect.signature(job).parameters.values())[2:]
    return {
        parameter.name: _PARSERS[parameter.annotation]
        for parameter in extra_parameters
        if parameter.annotation in _PARSERS
    }


def parse_options(job: Job, raw_options: Mapping[str, str]) -> dict[str, object]:
    """Parse command-line options into keyword arguments for the job."""
    parsers, kwargs = get_option_parsers(job), {}
    for name, text in raw_options.items():
        try:
            kwargs[name] = parsers[name](text)
        except (KeyError, ValueError):
            supported_options = ", ".join(parsers) or "none"
            raise ValueError(
                f"{job.__name__} cannot take {name}={text}; its options are: {supported_options}"
            ) from None
    return kwargs
