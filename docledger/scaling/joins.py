"""Skew-aware joins that distribute hot keys across multiple tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from docledger.sources.scratch import checkpoint

ROWS_PER_SALT_BUCKET = 2_000
MAX_SALT_BUCKETS = 4_096
MAX_SALTED_KEYS = 10_000

_REPEATS_PER_ARRAY = 10_000


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, using null-safe equality.

    Adaptive query execution (AQE) broadcasts the table if it is small, and otherwise splits skewed
    partitions. Splitting requires that both sides come directly from a shuffle and that no
    downstream operator relies on the join's partitioning, which rarely holds next to an aggregation
    on the same keys. Joining on a single struct of the keys guarantees both conditions.
    """
    join_key = struct(*keys)
    value_cols = [name for name in table.columns if name not in keys]
    lookup_df = table.select(join_key.alias("_lookup_key"), *value_cols)
    return rows.join(lookup_df, join_key == col("_lookup_key"), how).drop("_lookup_key")


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    rows_per_bucket: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Compute ``left.join(right, key, "left")``, salting keys skewed on either or both sides.

    Each side of a skewed key is split into salt buckets, and every pair of left and right buckets
    gets its own join key. Detecting skew requires an extra scan of ``key`` on both sides.
    """
    right = right.filter(isnotnull(key))
    is_left = col("is_left")
    keys_df = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    key_counts = keys_df.groupBy(key).agg(
        count_if(is_left).alias("left"), count_if(~is_left).alias("right")
    )
    return _join_with_salt(
        left, right, key, _find_skewed_keys(key_counts, key, rows_per_bucket)
    )


def replicate_per_copy(
    rows: DataFrame,
    copies: DataFrame,
    key: str,
    condition: Column,
    rows_per_bucket: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Compute ``rows.join(copies.where(condition).select(key), key)`` by replicating rows.

    Assumes that every copy contributes its own rows. Copies are counted first, so each row joins to
    a single count and is then exploded. The work per key is still quadratic in its number of
    copies, so the number of salt buckets is based on that estimate.
    """
    total, offset = col("_counted"), col("_start")
    counts = checkpoint(
        copies.groupBy(key).agg(
            count("*").alias("all"), count_if(condition).alias("_counted")
        )
    )
    sizes = counts.withColumns({"left": col("all") * (total + 1.0), "right": lit(1)})
    matches = counts.filter(total > 0).drop("all")
    joined_df = _join_with_salt(
        rows, matches, key, _find_skewed_keys(sizes, key, rows_per_bucket)
    )
    offsets = sequence(lit(0), total - 1, lit(_REPEATS_PER_ARRAY))
    repeat_count = least(total - offset, lit(_REPEATS_PER_ARRAY)).cast("int")
    return (
        joined_df.withColumn("_start", explode(offsets))
        .withColumn("_repeat", explode(array_repeat(lit(True), repeat_count)))
        .select(*rows.columns)
    )


def repartition_for_fanout(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition before a fan-out, with an explicit partition count to prevent AQE coalescing."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _find_skewed_keys(sizes: DataFrame, key: str, rows_per_bucket: int) -> DataFrame:
    """Return salt bucket counts for the keys with the largest ``left`` or ``right`` sizes.

    The result is capped so that it can be broadcast. Keys beyond the cap are joined unsalted, and
    are no larger than any of the ``MAX_SALTED_KEYS`` selected keys.
    """

    def num_buckets(side: str) -> Column:
        capped = least(ceil(col(side) / rows_per_bucket), lit(MAX_SALT_BUCKETS))
        return greatest(capped, lit(1)).cast("int").alias(f"_{side}_pieces")

    size = greatest("left", "right")
    skewed_df = (
        sizes.filter(size > rows_per_bucket)
        .orderBy(size.desc(), key)
        .limit(MAX_SALTED_KEYS)
    )
    return checkpoint(skewed_df.select(key, num_buckets("left"), num_buckets("right")))


def _join_with_salt(
    left: DataFrame, right: DataFrame, key: str, skewed_df: DataFrame
) -> DataFrame:
    if skewed_df.isEmpty():
        return left.join(right, key, "left")

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        buckets = {
            name: coalesce(f"_{name}_pieces", lit(1)) for name in (side, other_side)
        }
        # The partition ID spreads duplicate rows and, unlike a random salt, is stable on retry.
        salt = xxhash64(*df.columns, spark_partition_id())
        return lookup(df, broadcast(skewed_df), [key]).select(
            *df.columns,
            (buckets[other_side] > 1).alias(f"_{side}_is_copied"),
            pmod(salt, buckets[side]).cast("int").alias(f"_{side}_piece"),
            explode(sequence(lit(0), buckets[other_side] - 1)).alias(
                f"_{other_side}_piece"
            ),
        )

    join_keys = [key, "_left_piece", "_right_piece"]
    salted_left = repartition_for_fanout(add_salt(left, "left", "right"), join_keys)
    joined_df = salted_left.join(add_salt(right, "right", "left"), join_keys, "left")
    # A left row is replicated only if its key has matches, so unmatched replicas must be dropped.
    should_keep = isnotnull("_right_is_copied") | ~col("_left_is_copied")
    value_cols = [name for name in (*left.columns, *right.columns) if name != key]
    return joined_df.filter(should_keep).select(key, *value_cols)
