"""Discovery of the built-in queries."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

_PACKAGES = (
    "plans",
    "reports",
    "search",
    "quality",
    "networks",
    "geography",
    "trends",
    "visitors",
    "peers",
    "sketches",
    "models",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries, keyed by name. Each takes a SparkSession and a table directory."""
    modules = [import_module(f"footfall.{package}.queries") for package in _PACKAGES]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a ``queries`` module, excluding imports."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
