"""Job registry for the CLI and schedulers."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from jobsieve import models, plans, streaming
from jobsieve.streaming.attempts import SightingAttempts
from jobsieve.streaming.cards import HourlyCards, PositionFlush, SeenWithExpiry
from jobsieve.streaming.events import ErrorBursts, RunProgress

STREAMS = (
    SeenWithExpiry,
    PositionFlush,
    HourlyCards,
    RunProgress,
    ErrorBursts,
    SightingAttempts,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover jobs: public functions taking ``(spark, data_dir, ...)``, excluding ``read_*``."""
    modules = [
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, models, streaming)
        for module in iter_modules(package.__path__)
    ]
    jobs_by_name = {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and [*inspect.signature(function).parameters][:2] == ["spark", "data_dir"]
    }
    return dict(sorted(jobs_by_name.items()))
