"""Tests that skew-resistant operations return the same results as their naive equivalents."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    spark_partition_id,
)

from docledger.scaling import running
from docledger.scaling.graphs import connected_components, find_roots
from docledger.scaling.joins import lookup, replicate_per_copy, salted_left_join
from docledger.scaling.ranking import first_per_key
from tests.comparison import assert_same_rows, get_final_plan

pytestmark = pytest.mark.usefixtures("scattered")

# With these Spark defaults, small inputs run in a single task regardless of the join output size.
COALESCE_AND_BROADCAST_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "10m",
}


def build_skewed_df(spark, row_count, seed, value_column="value"):
    """Build a DataFrame in which about 50% of rows have key 0 and 10% have a null key."""
    rng = random.Random(seed)
    keys = [
        rng.choices([0, None, rng.randrange(40)], [5, 1, 4])[0]
        for _ in range(row_count)
    ]
    rows = [
        (key, row_id, rng.choice([None, *range(30)])) for row_id, key in enumerate(keys)
    ]
    return spark.createDataFrame(
        rows, f"key int, {value_column}_id int, {value_column} int"
    )


def max_partition_fraction(df):
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(spark, configure, keys):
    configure({"spark.sql.shuffle.partitions": "16"})
    df = build_skewed_df(spark, 600, 1)
    window = Window.partitionBy(*keys).orderBy("value_id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = df.withColumns(
        {
            "n": count("*").over(preceding_window),
            "below": coalesce(F.sum("value").over(preceding_window), lit(0)),
            "above": coalesce(F.sum("value").over(following_window), lit(0)),
            "last": F.max("value").over(preceding_window),
            "next": F.max("value").over(following_window),
        }
    )
    actual_df = running.accumulate(
        df,
        keys,
        ["value_id"],
        n=running.count_before(),
        below=running.sum_before("value"),
        above=running.sum_after("value"),
        last=running.max_before("value"),
        next=running.max_after("value"),
    )
    assert_same_rows(actual_df, expected_df)
    assert max_partition_fraction(actual_df) < 1 / 10


def test_medians_are_exact(spark):
    df = build_skewed_df(spark, 500, 2).dropna(subset="value")
    groups = defaultdict(list)
    for row in df.collect():
        groups[row.key].append(row.value)
    medians = running.compute_lower_medians(df, ["key"], "value").collect()
    expected = {
        (key, statistics.median_low(values), len(values))
        for key, values in groups.items()
    }
    assert len(medians) == len(expected) and set(medians) == expected


@pytest.mark.parametrize("rows_per_piece", [1, 7, 10_000])
def test_salted_join_matches_unsalted_join(spark, rows_per_piece):
    left_df = build_skewed_df(spark, 120, 3, "left")
    right_df = build_skewed_df(spark, 40, 4, "right")
    left_df = left_df.union(left_df)
    right_df = right_df.union(right_df)
    joined_df = salted_left_join(left_df, right_df, "key", rows_per_piece)
    assert_same_rows(joined_df, left_df.join(right_df, "key", "left"))


@pytest.mark.parametrize("settings", [{}, COALESCE_AND_BROADCAST_CONF])
def test_salted_join_distributes_hot_key_across_partitions(spark, configure, settings):
    configure({"spark.sql.shuffle.partitions": "16", **settings})
    left_df = build_skewed_df(spark, 600, 3, "left")
    right_df = build_skewed_df(spark, 200, 4, "right")
    assert max_partition_fraction(left_df.join(right_df, "key", "left")) > 0.9
    assert max_partition_fraction(salted_left_join(left_df, right_df, "key", 10)) < 0.2


def test_lookup_between_aggregations_uses_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(60_000).selectExpr(
        "if(id % 2 = 0, null, id % 999) key", "xxhash64(id) v"
    )
    joined_df = lookup(df, df.groupBy("key").agg(F.max("v").alias("top")), ["key"])
    result_df = joined_df.groupBy("key").agg(
        count_if(col("v") == col("top")).alias("n")
    )
    assert {row.n for row in result_df.collect()} == {1}
    assert "skew=true" in get_final_plan(result_df)


def test_first_per_key_applies_group_limit_before_shuffle(spark):
    plan = get_final_plan(
        first_per_key(build_skewed_df(spark, 50, 5), ["key"], ["value_id"])
    )
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


def test_replication_handles_counts_beyond_single_array_size(spark):
    copy_counts = [1, 2, 10_000, 10_001, 25_000]
    df = spark.createDataFrame([(n,) for n in [0, *copy_counts]], "key int")
    copies_df = df.select("key", explode(array_repeat("key", "key")))
    counts = (
        replicate_per_copy(df, copies_df, "key", lit(True))
        .groupBy("key")
        .count()
        .collect()
    )
    assert dict(counts) == {n: n for n in copy_counts}


@pytest.mark.parametrize("settings", [{}, COALESCE_AND_BROADCAST_CONF])
def test_replication_distributes_hot_key_across_partitions(spark, configure, settings):
    configure({"spark.sql.shuffle.partitions": "16", **settings})
    df = build_skewed_df(spark, 400, 7)
    is_counted = col("value") > 5
    replicated_df = replicate_per_copy(df, df, "key", is_counted, 500)
    assert_same_rows(replicated_df, df.join(df.filter(is_counted).select("key"), "key"))
    assert max_partition_fraction(replicated_df) < 0.2


@pytest.mark.parametrize("edges_per_chunk", [40, 100_000])
def test_connected_components_of_path_star_and_random_graphs(spark, edges_per_chunk):
    rng = random.Random(6)
    edges = [(n, n + 1) for n in range(300)] + [(1000, 1000 + n) for n in range(200)]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(110)
    ]
    expected_by_node = {}
    for src, dst in edges:
        merged = expected_by_node.get(src, frozenset([src])) | expected_by_node.get(
            dst, frozenset([dst])
        )
        expected_by_node.update(dict.fromkeys(merged, merged))

    actual_components = defaultdict(set)
    edges_df = spark.createDataFrame(edges, "node long, neighbour long")
    rows = connected_components(edges_df, edges_per_chunk).collect()
    for row in rows:
        actual_components[row.component].add(row.node)
    assert len(rows) == len(expected_by_node)
    assert set(map(frozenset, actual_components.values())) == set(
        expected_by_node.values()
    )
    assert all(
        component_id in members for component_id, members in actual_components.items()
    )


def test_find_roots_resolves_chains_and_returns_null_for_cycles(spark):
    chain = {n: n - 1 for n in range(1, 71)}
    cycles = {100: 100, 101: 102, 102: 103, 103: 101, 104: 103, 105: 104}
    edges_df = spark.createDataFrame(
        (chain | cycles | {200: 35}).items(), "node long, parent long"
    )
    actual = {row.node: (row.root, row.depth) for row in find_roots(edges_df).collect()}
    assert actual == {n: (0, n) for n in chain} | dict.fromkeys(
        cycles, (None, None)
    ) | {200: (0, 36)}
