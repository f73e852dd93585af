"""Catalog of the built-in queries, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from nestweave.plans import (
    academic,
    citations,
    communities,
    learning,
    migration,
    similarity,
    social,
    streams,
)

_MODULES = (
    migration,
    academic,
    citations,
    similarity,
    social,
    communities,
    learning,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
