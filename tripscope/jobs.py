"""The catalogue of jobs, by name, for the command line and for schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripscope.plans import archives, bike, compare, deliveries, history, rides, steps
from tripscope.streaming import bike as bike_streams
from tripscope.streaming import rides as ride_streams

_MODULES = [bike, rides, compare, history, deliveries, archives, steps, bike_streams, ride_streams]


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job taking (spark, data_dir), by function name."""
    jobs: dict[str, Callable] = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            extra_required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and not extra_required:
                jobs.setdefault(name, fn)
    return dict(sorted(jobs.items()))
