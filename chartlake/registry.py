"""The ready-made queries by name: the public functions of each package's ``queries`` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "ingest",
    "plans",
    "quality",
    "analytics",
    "identity",
    "learning",
    "streaming",
)


def accepts_target(query: Callable) -> bool:
    """Whether a query writes tables or files, and can be told where."""
    return "target" in inspect.signature(query).parameters


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every query that takes a session and a data folder."""
    modules = [
        importlib.import_module(f"chartlake.{package}.queries") for package in PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
