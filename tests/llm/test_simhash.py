"""Tests that SimHash fingerprints and near-duplicate clusters match an all-pairs reference."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from docledger.llm import queries, simhash
from docledger.llm.simhash import (
    block_masks,
    build_similarity_edges,
    drop_near_duplicates,
)
from tests.llm.corpus import EDGE_CASE_ROWS, build_documents_df, generate_prose


def compute_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    pairs = itertools.combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def generate_near_duplicates():
    rng, rows = random.Random(0), []
    for seed in range(8):
        words = generate_prose(seed, 400).split(" ")
        for _ in range(12):
            words[rng.randrange(len(words))] = "edited"
            rows.append((rng.randrange(10**6) + 10**4, " ".join(words)))
    return rows


def test_matches_brute_force_on_edit_chains_and_edge_case_rows(
    spark, scattered, folder_of
):
    rows = [
        *generate_near_duplicates(),
        *EDGE_CASE_ROWS,
        (1, "Four Words Of Text"),
        (2, " four\twords\nof  text "),
    ]
    doc_fingerprints = [(doc_id, compute_simhash(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )
    assert max(map(len, components.values())) > 3

    def get_component_id(fingerprint):
        return min(
            (
                n
                for n, fp in doc_fingerprints
                if fp in components[fingerprint] and n is not None
            ),
            default=None,
        )

    result = queries.simhash_near_dedup(spark, folder_of(rows)).collect()
    assert Counter(map(tuple, result)) == Counter(
        (n, f"{fp:016x}", get_component_id(fp)) for n, fp in doc_fingerprints
    )


@pytest.mark.parametrize("paired", [2, 1_000])
@pytest.mark.parametrize("distance", [1, 4])
def test_tiling_skewed_buckets_preserves_connected_components(
    spark, scattered, distance, paired
):
    rng = random.Random(distance)
    bits = rng.sample(range(63), 4 + 6 * distance) + [63]
    unsigned = {sum(rng.getrandbits(1) << bit for bit in bits) for _ in range(400)}
    fingerprints = np.array(list(unsigned), np.uint64).view(np.int64).tolist()
    nodes_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    expected = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )
    assert 10 < len(set(expected.values())) < len(fingerprints)
    edges_df = build_similarity_edges(
        nodes_df, distance, per_slice=2, paired_slices=paired
    )
    assert find_connected_components(fingerprints, edges_df.collect()) == expected


def test_large_cluster_needs_few_comparisons_and_retains_leaf_nodes(spark, monkeypatch):
    tiled_row_counts = []
    original_verify_tiles = simhash._verify_tiles

    def verify_tiles_spy(tiled_df, distance):
        tiled_row_counts.append(tiled_df.count())
        return original_verify_tiles(tiled_df, distance)

    monkeypatch.setattr(simhash, "_verify_tiles", verify_tiles_spy)
    # Each leaf is a near-duplicate of exactly one cluster member; the outlier matches none.
    cluster = range(1_024)
    leaves = [15 << 10 | 5, 15 << 14 | 900]
    outlier = 31 << 16
    fingerprints = [*cluster, *leaves, outlier]
    nodes_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    components = find_connected_components(
        fingerprints, build_similarity_edges(nodes_df, per_slice=8).collect()
    )
    assert set(components.values()) == {
        frozenset([*cluster, *leaves]),
        frozenset([outlier]),
    }
    # Five buckets contain the whole cluster; pairing their 128 slices would replicate it 640 times.
    assert sum(tiled_row_counts) < 25 * len(fingerprints)


@pytest.mark.parametrize("blocks", [5, 6, 8])
def test_any_four_bit_flips_leave_at_least_one_mask_unaffected(blocks):
    rng = random.Random(blocks)
    masks = block_masks(blocks, 4)
    for _ in range(2_000):
        flipped = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped == 0 for mask in masks)


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    input_df = build_documents_df(
        spark, [*EDGE_CASE_ROWS, *[(n, "much copied") for n in range(3, 500)]]
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    expected = [3, 9001, 9004, 9005, 9006, 9007, 9008, 9008, None, -5]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_input(spark, folder_of):
    assert queries.simhash_near_dedup(spark, folder_of([])).collect() == []
