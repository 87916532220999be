"""Detect near duplicates with SimHash and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

When split into m blocks, two fingerprints within Hamming distance k match on at least m - k blocks.
Each combination of m - k blocks is therefore a bucket key, and only fingerprints in the same bucket
are compared. Fingerprints are deduplicated first, skewed buckets are tiled across tasks, and each
task emits a spanning forest of its verified edges instead of all matching pairs. In very large
clusters, fingerprints already known to be connected are not compared. Connectivity is preserved.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
)

from docledger.llm.batches import Texts, enumerate_runs, map_texts, split_words
from docledger.llm.rows import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    filter_duplicate_key_rows,
    select_keyed_texts,
)
from docledger.scaling.graphs import connected_components, union_components
from docledger.scaling.joins import repartition_for_fanout, lookup
from docledger.sources.scratch import scratch_table

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
FINGERPRINTS_PER_SPLIT = 1_024
MAX_ALL_PAIRS_SPLITS = 16

_BITS = 64
_SEED = 42
_TARGET_BUCKET_SIZE = 64
_EDGES_PER_MERGE = 1 << 20
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Assign each row to a near-duplicate cluster.

    Returns ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``is_first``.
    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    minimum id in the connected component, or null if all its ids are null. ``is_first`` marks the
    document with that id, breaking ties by lowest ``text_hash``. Duplicate rows get identical
    results. See :func:`compute_fingerprints` for short and null texts. Empty input produces empty
    output, and other columns are ignored.
    """
    fingerprints = scratch_table(compute_fingerprints(documents, shingle_words))
    sort_key = struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY_COLUMNS)
    nodes = scratch_table(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("own_first"))
    )
    components = connected_components(
        build_similarity_edges(nodes.select("fingerprint"), max_distance)
    )
    connected_nodes = scratch_table(
        nodes.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    representatives = connected_nodes.groupBy("component").agg(
        F.min("own_first").alias("first")
    )
    node_representatives = lookup(
        connected_nodes, representatives, ["component"]
    ).select("fingerprint", "first")
    clusters = nodes.join(node_representatives, "fingerprint", "left").select(
        "fingerprint", coalesce("first", "own_first").alias("first")
    )
    return lookup(fingerprints, clusters, ["fingerprint"]).select(
        *fingerprints.columns,
        col("first.doc_id").alias("component_id"),
        (sort_key == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per cluster from :func:`cluster_near_duplicates`, with all columns."""
    clusters = cluster_near_duplicates(documents, shingle_words, max_distance)
    # Serialize the key to one string so the join can reuse the groupBy's shuffle of the texts.
    representative_key = to_json(struct(*DOCUMENT_KEY_COLUMNS))
    row_key = to_json(document_key(documents))
    representatives = (
        clusters.filter("is_first")
        .select(representative_key.alias("document"))
        .distinct()
    )
    keyed_rows = documents.select(struct("*").alias("row"), row_key.alias("document"))
    deduplicated = keyed_rows.groupBy("document").agg(first("row").alias("row"))
    return deduplicated.join(representatives, "document").select("row.*")


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and 64-bit SimHash ``fingerprint`` as a long.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64
    of more than half of the space-joined shingles, including duplicates. A text with fewer than
    ``shingle_words`` words forms one shingle. Null texts and texts with no words get fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        return [_majority_bits(*_shingle_hashes(texts, shingle_words), len(texts))]

    return map_texts(
        select_keyed_texts(documents), fingerprint_batch, "fingerprint long"
    )


def build_similarity_edges(
    nodes: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    per_slice: int = FINGERPRINTS_PER_SPLIT,
    paired_slices: int = MAX_ALL_PAIRS_SPLITS,
) -> DataFrame:
    """Return edges (``node``, ``neighbour``) with the same connectivity as all matching pairs.

    ``nodes`` must be unique by ``fingerprint``. Each bucket is divided into splits of about
    ``per_slice`` fingerprints, and a tile holds at most two splits regardless of bucket size. For
    buckets with up to ``paired_slices`` splits, every pair of splits gets a tile. Larger buckets
    are first searched within each split, which connects most of a near-duplicate cluster; only
    fingerprints outside the largest component are then compared against all splits.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("max_distance must lie between 0 and 16")
    masks = block_masks(_choose_block_count(nodes.count(), max_distance), max_distance)
    keys = ", ".join(
        f"xxhash64({n}, fingerprint & {mask}L)" for n, mask in enumerate(masks)
    )
    bucketed = nodes.selectExpr("fingerprint", f"explode(array({keys})) AS bucket")
    members = scratch_table(
        filter_duplicate_key_rows(bucketed, "bucket", "fingerprint").select(
            "fingerprint", "bucket", ceil(col("size") / per_slice).alias("slices")
        )
    )
    is_skewed = col("slices") > paired_slices
    split_id = _assign_split("slices")
    paired_split_ids = when(is_skewed, array(split_id)).otherwise(
        _all_split_ids("slices")
    )
    tiled = members.withColumn("other", explode(paired_split_ids)).withColumns(
        {"row": least(split_id, "other"), "column": greatest(split_id, "other")}
    )
    edges = _verify_tiles(tiled, max_distance)
    if (skewed_members := members.filter(is_skewed)).isEmpty():
        return edges
    edges = scratch_table(edges)
    return edges.union(
        _verify_tiles(
            _build_residual_tiles(skewed_members, edges, per_slice), max_distance
        )
    )


def block_masks(n_blocks: int, max_distance: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of ``n_blocks - max_distance`` blocks."""
    bounds = [_BITS * block // n_blocks for block in range(n_blocks + 1)]
    single_block_masks = [
        (1 << end) - (1 << start) for start, end in itertools.pairwise(bounds)
    ]
    masks = [
        sum(combination)
        for combination in itertools.combinations(
            single_block_masks, n_blocks - max_distance
        )
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _choose_block_count(n_fingerprints: int, max_distance: int) -> int:
    """Choose enough blocks to limit chance bucket collisions. The count does not affect recall."""
    for n_blocks in itertools.count(max_distance + 2):
        key_bits = _BITS * (n_blocks - max_distance) // n_blocks
        if n_fingerprints >> key_bits <= _TARGET_BUCKET_SIZE:
            return n_blocks


def _assign_split(split_count_column: str) -> Column:
    """Assign a split by hash, including the bucket so fingerprints group differently per bucket."""
    return pmod(F.hash("fingerprint", "bucket"), split_count_column)


def _all_split_ids(split_count_column: str) -> Column:
    return sequence(lit(0), col(split_count_column) - 1)


def _build_residual_tiles(
    members: DataFrame, edges: DataFrame, per_slice: int
) -> DataFrame:
    """Build tiles pairing members outside a bucket's largest component with the whole bucket."""
    components = connected_components(edges).toDF("fingerprint", "component")
    component = coalesce("component", "fingerprint")
    labeled = lookup(members, components, ["fingerprint"]).withColumn(
        "component", component
    )
    labeled = scratch_table(labeled)
    component_sizes = labeled.groupBy("bucket", "component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        ceil((F.sum("count") - F.max("count")) / per_slice).alias("stray_slices"),
    )
    candidates = lookup(
        labeled,
        scratch_table(bucket_stats.filter("stray_slices > 0")),
        ["bucket"],
        "inner",
    )
    residual_members = (
        candidates.filter("component != largest")
        .withColumn("row", _assign_split("stray_slices"))
        .withColumn("column", explode(_all_split_ids("slices")))
    )
    all_members = candidates.withColumn("row", explode(_all_split_ids("stray_slices")))
    return residual_members.unionByName(
        all_members.withColumn("column", _assign_split("slices"))
    )


def _verify_tiles(tiled: DataFrame, max_distance: int) -> DataFrame:
    """Return edges connecting near duplicates within each (``bucket``, ``row``, ``column``) tile."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = _find_spanning_edges(batch["tile"], max_distance)
            yield pa.record_batch(edges, ["node", "neighbour"])

    tile_key = ["bucket", "row", "column"]
    repartitioned = repartition_for_fanout(
        tiled.select(*tile_key, "fingerprint"), tile_key
    )
    tiles = repartitioned.groupBy(*tile_key).agg(
        collect_list("fingerprint").alias("tile")
    )
    return (
        tiles.select("tile")
        .mapInArrow(verify_batches, "node long, neighbour long")
        .distinct()
    )


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every shingle."""
    words = split_words(pc.ascii_lower(texts))
    empty, space = pa.array(["", " "], pa.large_string())
    delimited = Texts.of(pc.binary_join_element_wise(words.values, empty, space))
    widths = np.minimum(words.counts, shingle_words)
    row_indices, positions = enumerate_runs(words.counts - widths + (widths > 0))
    word_indices = words.bounds[row_indices] + positions
    starts = delimited.offsets[word_indices]
    ends = delimited.offsets[word_indices + widths[row_indices]] - 1
    raw = delimited.raw
    digest = xxhash.xxh64_intdigest
    hashes = (
        digest(raw[start:end], _SEED) for start, end in zip(starts.data, ends.data)
    )
    return np.fromiter(hashes, "<u8", len(row_indices)), row_indices


def _majority_bits(
    hashes: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return the bitwise majority of each row's hashes. Counting by byte takes 8 passes, not 64."""
    bin_offsets = row_indices * 256
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=256 * n_rows).reshape(
            n_rows, 256
        )
        @ _BYTE_TO_BITS
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = (
        2 * np.hstack(bit_counts) > np.bincount(row_indices, minlength=n_rows)[:, None]
    )
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()


def _find_spanning_edges(tiles: pa.ListArray, max_distance: int) -> list[np.ndarray]:
    """Compare all pairs within each tile and link each fingerprint to its component's minimum."""
    fingerprints = tiles.flatten().to_numpy()
    sizes = tiles.value_lengths().to_numpy()
    tile_indices, positions = enumerate_runs(sizes)
    n_remaining = sizes[tile_indices] - positions - 1
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    pending_edges = []
    n_pending = 0
    active = np.flatnonzero(n_remaining)
    for step in range(1, sizes.max(initial=0)):
        distances = np.bitwise_count(
            (fingerprints[active] ^ fingerprints[active + step]).view(np.uint64)
        )
        matches = active[distances <= max_distance]
        pending_edges.append([node_indices[matches], node_indices[matches + step]])
        n_pending += len(matches)
        active = active[n_remaining[active] > step]
        if n_pending >= _EDGES_PER_MERGE or not len(active):
            roots = union_components(roots, *np.hstack(pending_edges))
            pending_edges = []
            n_pending = 0
    is_non_root = roots != np.arange(len(nodes))
    return [nodes[is_non_root], nodes[roots[is_non_root]]]
