"""Registry of named queries. Each takes a session and a data directory and returns a DataFrame."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

_QUERY_PACKAGES = (
    "plans.feed",
    "plans.pings",
    "plans.dashboard",
    "plans.history",
    "plans.routes",
    "plans.tracks",
    "plans.places",
    "plans.summaries",
    "plans.models",
    "streaming",
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = (
        importlib.import_module(f"fleetwake.{package}.queries")
        for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
