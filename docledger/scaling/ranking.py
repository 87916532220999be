"""Top-N selection within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies a limit on ``row_number`` both before and after the shuffle (a partial
    ``WindowGroupLimit``), so a group of any size shuffles at most ``limit`` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, with the pre-shuffle limit of :func:`top_per_key`."""
    return top_per_key(df, keys, order, 1, "_place").drop("_place")


def most_frequent(value: Column, count: str) -> Column:
    """Aggregate pre-counted values to their non-null mode, choosing the smallest on a tie."""
    return F.min(when(value.isNotNull(), struct(-col(count), value.alias("value"))))[
        "value"
    ]
