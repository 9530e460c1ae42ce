"""Discover the named queries for the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from plumbline.plans import (
    boosting,
    clustering,
    kmeans,
    linear,
    logistic,
    persistence,
    preparation,
    saved_topics,
    streams,
    vocabularies,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    preparation,
    vocabularies,
    logistic,
    linear,
    kmeans,
    boosting,
    persistence,
    saved_topics,
    clustering,
    streams,
)


def get_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
