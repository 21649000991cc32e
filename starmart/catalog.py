"""Catalog of the named queries that run against a data directory."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = ("plans", "quality", "analysis", "marts", "models", "streaming")

Query = Callable[[SparkSession, str], DataFrame]


def _is_query(obj: object) -> bool:
    if not inspect.isfunction(obj) or obj.__name__.startswith("_"):
        return False
    parameters = inspect.signature(obj).parameters.values()
    required = [
        param.name for param in parameters if param.default is inspect.Parameter.empty
    ]
    return required == ["spark", "data_dir"]


def discover_queries() -> dict[str, Query]:
    """Return the public job functions that require exactly `(spark, data_dir)`, keyed by name."""
    queries = {}
    for name in PACKAGES:
        package = import_module(f"starmart.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for obj in vars(import_module(module_info.name)).values():
                if getattr(obj, "__module__", None) == module_info.name and _is_query(
                    obj
                ):
                    queries[obj.__name__] = obj
    return queries
