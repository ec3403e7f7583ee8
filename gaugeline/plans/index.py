"""Registry for looking up plans by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugeline.plans import (
    checks,
    forecasts,
    health,
    loads,
    logs,
    monitoring,
    reports,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in (
            reports,
            logs,
            checks,
            loads,
            monitoring,
            health,
            forecasts,
            streams,
        )
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }
