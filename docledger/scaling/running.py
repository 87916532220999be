"""Running aggregates and medians that scale to groups of any size.

A window function processes an entire group in one task. This module first range-partitions the rows
by (group, order), so that a large group spans many partitions. Each partition evaluates its own
window and merges in an offset computed from one summary row per other partition of the group.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    count,
    desc_nulls_last,
    greatest,
    lit,
    spark_partition_id,
)

from docledger.functions.measures import zero_if_null
from docledger.scaling.joins import lookup
from docledger.sources.scratch import checkpoint

_PARTITION_ID_COLUMN = "_slice"


class RunningAggregate(NamedTuple):
    """An aggregate over the preceding or following rows, excluding the current row."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column | str, Column | str], Column]
    looks_ahead: bool


def _null_safe_add(one: Column | str, other: Column | str) -> Column:
    return zero_if_null(one) + zero_if_null(other)


def sum_before(value: Column | str) -> RunningAggregate:
    """Sum the preceding rows in the group, giving 0 for the first row."""
    return RunningAggregate(value, F.sum, _null_safe_add, looks_ahead=False)


def sum_after(value: Column | str) -> RunningAggregate:
    """Sum the following rows in the group, giving 0 for the last row."""
    return RunningAggregate(value, F.sum, _null_safe_add, looks_ahead=True)


def count_before() -> RunningAggregate:
    """Count the preceding rows in the group."""
    return sum_before(lit(1))


def max_before(value: Column | str) -> RunningAggregate:
    """Take the maximum over the preceding rows in the group, or null if there are none."""
    return RunningAggregate(value, F.max, greatest, looks_ahead=False)


def max_after(value: Column | str) -> RunningAggregate:
    """Take the maximum over the following rows in the group, or null if there are none."""
    return RunningAggregate(value, F.max, greatest, looks_ahead=True)


def accumulate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add a column for each of ``measures``, grouped by ``keys`` and sorted by ``order``.

    ``order`` takes expressions without a sort direction and sorts them ascending, nulls first. If
    ``keys`` is empty, all rows form one group. Range partitioning relies on sampling, so the result
    is checkpointed to ensure that both passes see the same partitions.
    """
    window_keys = [*keys, _PARTITION_ID_COLUMN]
    partitioned_df = checkpoint(
        rows.repartitionByRange(*keys, *order).withColumn(
            _PARTITION_ID_COLUMN, spark_partition_id()
        )
    )
    num_partitions = max(partitioned_df.rdd.getNumPartitions(), 1)
    # Repartition by ID, since hash partitioning could assign several ranges to the same task.
    partial_df = partitioned_df.repartitionById(
        num_partitions, _PARTITION_ID_COLUMN
    ).withColumns(
        {
            name: _aggregate_over_window(measure, measure.value, window_keys, order)
            for name, measure in measures.items()
        }
    )
    offsets_df = _compute_partition_offsets(
        partitioned_df.filter(lit(num_partitions > 1)), keys, measures
    )
    return lookup(partial_df, broadcast(offsets_df), window_keys).select(
        *rows.columns,
        *[
            measure.merge(name, f"_{name}").alias(name)
            for name, measure in measures.items()
        ],
    )


def compute_lower_medians(
    rows: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Return each group's ``size`` and exact ``median``, using the lower of two middle values."""
    counts = rows.groupBy(*keys, value).agg(count("*").alias("equal"))
    ranked = accumulate(
        counts, keys, [value], below=sum_before("equal"), above=sum_after("equal")
    )
    below = col("below")
    equal = col("equal")
    above = col("above")
    return ranked.filter((below < equal + above) & (above <= below + equal)).select(
        *keys, col(value).alias("median"), (below + equal + above).alias("size")
    )


def _compute_partition_offsets(
    df: DataFrame, keys: Sequence[str], measures: dict[str, RunningAggregate]
) -> DataFrame:
    """Return the contribution of a group's other partitions to each measure, as ``_<name>``.

    Only the first and last groups in a partition can cross its boundaries, so the result has at
    most two rows per partition.
    """
    totals = df.groupBy(*keys, _PARTITION_ID_COLUMN).agg(
        *[
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        ]
    )
    offset_cols = {
        f"_{name}": _aggregate_over_window(measure, name, keys, [_PARTITION_ID_COLUMN])
        for name, measure in measures.items()
    }
    return (
        totals.withColumns(offset_cols)
        .drop(*measures)
        .dropna(how="all", subset=list(offset_cols))
    )


def _aggregate_over_window(
    measure: RunningAggregate,
    value: Column | str,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> Column:
    """Aggregate ``value`` over the preceding or following rows.

    Following rows are handled by reversing the sort, as a shrinking frame takes quadratic time.
    """
    direction = desc_nulls_last if measure.looks_ahead else asc_nulls_first
    window = Window.partitionBy(*keys).orderBy(*map(direction, order))
    return measure.aggregate(value).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
