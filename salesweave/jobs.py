"""Job registry used by the CLI and schedulers to look up jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping
from datetime import date
from decimal import Decimal
from functools import cache

from pyspark.sql import DataFrame

from salesweave import plans, streaming
from salesweave.errors import ParameterError

Job = Callable[..., DataFrame]

_JOB_PREFIX = "run_"
_PARAMETER_PARSERS = {
    int: int,
    float: float,
    str: str,
    Decimal: Decimal,
    date: date.fromisoformat,
}


@cache
def all_jobs() -> dict[str, Job]:
    """Discover the ``run_<job>`` functions in ``plans`` and ``streaming``, keyed by job name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name.removeprefix(_JOB_PREFIX): job
        for module in modules
        for name, job in vars(module).items()
        if name.startswith(_JOB_PREFIX)
    }


def find_job(name: str) -> Job:
    """Look up a job by name, raising ``ParameterError`` if it does not exist."""
    if name not in all_jobs():
        raise ParameterError(f"there is no job {name!r}; the command 'jobs' lists them")
    return all_jobs()[name]


def get_description(job: Job) -> str:
    """Return the summary line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "`")


def accepts_lake_dir(job: Job) -> bool:
    """Return whether the job accepts a ``lake_dir`` parameter for its output tables."""
    return "lake_dir" in inspect.signature(job).parameters


def get_default_parameters(job: Job) -> dict[str, object]:
    """Return the defaults of the job parameters that can be parsed from strings."""
    params = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in params
        if type(param.default) in _PARAMETER_PARSERS
    }


def parse_parameters(job: Job, raw_params: Mapping[str, str]) -> dict[str, object]:
    """Parse string parameters into the types that ``job`` expects."""
    defaults, parsed = get_default_parameters(job), {}
    for name, text in raw_params.items():
        if name not in defaults:
            valid_names = ", ".join(defaults) or "none"
            raise ParameterError(
                f"the job has no parameter {name!r}; it takes {valid_names}"
            )
        try:
            parsed[name] = _PARAMETER_PARSERS[type(defaults[name])](text)
        except (ValueError, ArithmeticError):
            raise ParameterError(
                f"{name} is written like {defaults[name]}, not {text!r}"
            ) from None
    return parsed
