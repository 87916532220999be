"""Helpers that bind expensive expressions so they are evaluated once and reused."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, from_json, inline_outer, lit, struct, transform


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier so later filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expression at each
    reference, which would parse the same JSON dozens of times. It cannot do so through a generator,
    and a single-row generator leaves the result otherwise unchanged.
    """
    single_row = array(
        struct(*[column.alias(name) for name, column in columns.items()])
    )
    # Spark's size estimate only accounts for the new columns in a projection. Without one, the
    # result would look small enough to broadcast. inline_outer avoids an inferred pushdown filter.
    projected = df.withColumn("_one_row", single_row)
    return projected.select("*", inline_outer("_one_row")).drop("_one_row")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once, even inside array functions."""
    return transform(array(value), body)[0]


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Encode a small nested value as a single plan literal, not one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)
