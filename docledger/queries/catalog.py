"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from docledger.queries import (
    extraction,
    intake,
    learning,
    payables,
    repairs,
    runs,
    spend,
    streams,
    tables,
    validation,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    modules = (
        runs,
        repairs,
        tables,
        extraction,
        intake,
        validation,
        payables,
        spend,
        streams,
        learning,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
