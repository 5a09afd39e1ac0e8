"""Registry of named queries."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "publishing",
    "messaging",
    "delivery",
    "store",
    "change_feed",
    "warehouse",
    "catalog",
    "monitoring",
    "models",
    "steps",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"shelfstream.plans.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
