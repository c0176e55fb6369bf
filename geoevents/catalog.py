"""The ready-made queries on records: every public function in a package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "changes",
    "dashboard",
    "insurance",
    "learning",
    "maps",
    "quality",
    "regions",
    "research",
    "sketches",
    "streaming",
    "tourism",
    "warehouse",
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Each query by name. A query takes a session and the folder of the input tables."""
    modules = (f"geoevents.{package}.queries" for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in vars(import_module(module)).items()
        if inspect.isfunction(function)
        and function.__module__ == module
        and not name.startswith("_")
    }
