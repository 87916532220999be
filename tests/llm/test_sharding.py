"""Tests that the shard lookup table is balanced and stable, and each row is written exactly once."""

from collections import Counter

import pytest

from docledger.llm import queries
from docledger.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_lookup_table,
    write_shards,
)
from tests.comparison import assert_same_rows, get_final_plan
from tests.llm.corpus import EDGE_CASE_ROWS, build_documents_df


@pytest.mark.parametrize(
    ("shards", "size"), [(1, 2), (7, 7), (5, 101), (64, TABLE_SIZE)]
)
def test_slot_counts_differ_by_at_most_one(shards, size):
    slot_counts = Counter(build_lookup_table(range(shards), size))
    assert slot_counts.keys() == set(range(shards)) and slot_counts.total() == size
    assert max(slot_counts.values()) - min(slot_counts.values()) <= 1


@pytest.mark.parametrize(
    "after", [range(65), [shard for shard in range(64) if shard != 9][::-1]]
)
def test_adding_or_removing_a_shard_remaps_few_slots(after):
    n_remapped = sum(
        old != new
        for old, new in zip(build_lookup_table(range(64)), build_lookup_table(after))
    )
    assert 1 / 66 < n_remapped / TABLE_SIZE < 1.5 / 64


@pytest.mark.parametrize(
    ("shards", "size"), [([0], 9), ([0], 1), ([], 7), ([1, 1], 7), (range(8), 7)]
)
def test_rejects_invalid_lookup_table_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_distributes_duplicate_texts_evenly_without_shuffle(spark):
    duplicates_df = spark.range(20_000).selectExpr("id AS doc_id", "'same' AS text")
    sharded_df = assign_shards(duplicates_df, range(10), 1009)
    shard_by_slot = build_lookup_table(range(10), 1009)
    rows = sharded_df.collect()
    assert all(row.shard == shard_by_slot[row.slot] for row in rows)
    assert all(
        1_800 < size < 2_200 for size in Counter(row.shard for row in rows).values()
    )
    assert "hashpartitioning" not in get_final_plan(sharded_df)


def test_edge_case_rows_round_trip_through_shards(spark, tmp_path):
    input_df = build_documents_df(spark, EDGE_CASE_ROWS)
    written_df = write_shards(input_df, f"{tmp_path}/out", range(3), 101)
    assert_same_rows(written_df.drop("slot", "shard"), input_df.drop("slot", "shard"))
    assert written_df.filter("doc_id = 9008").select("shard").distinct().count() == 1
    assert len(list(tmp_path.glob("out/shard=*"))) == 3


def test_empty_input(spark, folder_of):
    assert queries.sharding(spark, folder_of([])).collect() == []
