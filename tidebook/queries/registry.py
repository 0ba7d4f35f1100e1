"""Discovery of named queries."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tidebook import queries


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each subpackage of `tidebook.queries`, keyed by name."""
    packages = (
        module.name
        for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
        if module.ispkg
    )
    return {
        name: function
        for package in packages
        for name, function in inspect.getmembers(
            importlib.import_module(package), inspect.isfunction
        )
        if function.__module__ == package and not name.startswith("_")
    }
