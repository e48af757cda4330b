"""Registry of jobs whose only required parameters are ``spark`` and ``inputs``, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfatlas.plans import (
    learning,
    loading,
    maintenance,
    maps,
    matching,
    quality,
    reports,
    robustness,
    steps,
    study,
)
from shelfatlas.streaming import ingest, prices

_MODULES = [
    study,
    loading,
    steps,
    quality,
    matching,
    maps,
    robustness,
    reports,
    learning,
    maintenance,
    ingest,
    prices,
]


def _is_job(func: Callable) -> bool:
    parameters = inspect.signature(func).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "inputs"]


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: func
    for module in _MODULES
    for name, func in vars(module).items()
    if inspect.isfunction(func)
    and func.__module__ == module.__name__
    and not name.startswith("_")
    and _is_job(func)
}
