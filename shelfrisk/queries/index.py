"""Discover the built-in queries and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfrisk import queries


class Query(NamedTuple):
    """A query function and its equivalent DuckDB SQL, if available."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Collect this package's public functions annotated to return a DataFrame, keyed by name."""
    registry = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, member in vars(module).items():
            is_public_function = (
                inspect.isfunction(member)
                and member.__module__ == module_info.name
                and not name.startswith("_")
            )
            if is_public_function and member.__annotations__.get("return") is DataFrame:
                registry[name] = Query(
                    member, getattr(module, f"{name.upper()}_SQL", None)
                )
    return registry
