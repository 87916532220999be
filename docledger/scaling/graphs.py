"""Connected components and parent chain resolution in a logarithmic number of passes."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from docledger.scaling.joins import lookup
from docledger.sources.scratch import checkpoint, scratch_table

EDGES_PER_CHUNK = 500_000

_HOPS_PER_PASS = 3


def build_token_edges(node_tokens: DataFrame) -> DataFrame:
    """Build edges (``node``, ``neighbour``) connecting all nodes that share a ``token``.

    Each node links to one hub per token, so the edge count is linear rather than quadratic.
    """
    hubs = node_tokens.groupBy("token").agg(
        F.min("node").alias("neighbour"), count("*").alias("n")
    )
    shared_hubs = hubs.filter(col("n") > 1).drop("n")
    edges = lookup(node_tokens, shared_hubs, ["token"], "inner").select(
        "node", "neighbour"
    )
    return edges.filter(col("node") != col("neighbour"))


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    labeled = lookup(nodes, connected_components(edges), ["node"])
    return checkpoint(labeled.withColumn("component", coalesce("component", "node")))


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return one row per ``node`` in ``edges``, with its representative node as ``component``.

    Each pass partitions the edges by node, finds local components within each task, and contracts
    each one to a single node. Representatives are chosen by a hash that is reseeded every pass, so
    the graph shrinks by a roughly constant factor even if it is one long path.
    """
    mappings = []
    edges = scratch_table(edges.select("node", "neighbour"))
    for seed in itertools.count():
        mapping = scratch_table(_merge_local_components(edges, seed, edges_per_chunk))
        mappings.append(mapping)
        edges = scratch_table(_contract_edges(edges, mapping))
        if edges.isEmpty():
            break
    components = mappings.pop()
    for prev_mapping in reversed(mappings):
        components = lookup(
            prev_mapping, components.toDF("component", "later"), ["component"]
        ).select("node", coalesce("later", "component").alias("component"))
    return components


def find_roots(links: DataFrame) -> DataFrame:
    """Follow ``parent`` pointers to find the ``root`` and ``depth`` of each ``node`` in ``links``.

    A root is a parent with no row of its own. Each pass uses pointer jumping: an unresolved path is
    extended by the paths of the nodes it reaches, multiplying its length. If a pass resolves no
    paths, the remaining ones lead into cycles and get a null root and depth.
    """
    initial_paths = links.selectExpr(
        "node", "parent AS root", "1L AS depth", "false AS done"
    )
    paths = scratch_table(initial_paths)
    active_count = None
    while True:
        next_hops = paths.toDF("root", "next_root", "next_depth", "next_done")
        active_paths = paths.filter("NOT done")
        # Every hop uses the same columns of ``next_hops``, so the joins share a single scan.
        for _ in range(_HOPS_PER_PASS):
            active_paths = lookup(active_paths, next_hops, ["root"]).selectExpr(
                "node",
                "coalesce(next_root, root) AS root",
                "depth + coalesce(next_depth, 0) AS depth",
                "done OR coalesce(next_done, true) AS done",
            )
        observation = Observation()
        active_metric = count_if(~col("done")).alias("unfinished")
        paths = scratch_table(
            paths.filter("done").union(active_paths).observe(observation, active_metric)
        )
        prev_active_count = active_count
        active_count = observation.get["unfinished"]
        if active_count in (0, prev_active_count):
            break
    return paths.selectExpr(
        "node", "if(done, root, NULL) AS root", "if(done, depth, NULL) AS depth"
    )


def union_components(
    parents: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Add edges to a task-local union-find; return the smallest node in each node's component."""
    while not np.array_equal(
        src_roots := parents[sources], dst_roots := parents[targets]
    ):
        np.minimum.at(
            parents, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
    return parents


def _merge_local_components(
    edges: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches, edges_per_chunk):
            yield from _merge_chunk(chunk).to_batches()

    symmetric_edges = edges.union(edges.select("neighbour", "node"))
    # Rebalancing keeps a node's edges in one partition, unless there are too many for one task.
    partitioned = symmetric_edges.hint("rebalance", "node").select(
        "*",
        *[
            xxhash64(column, lit(seed)).alias(f"{column}_rank")
            for column in edges.columns
        ],
    )
    schema = partitioned.selectExpr(
        "node", "node AS component", "node_rank AS rank"
    ).schema
    return (
        partitioned.mapInArrow(merge_partition, schema)
        .groupBy("node")
        .agg(min_by("component", "rank").alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabeled = lookup(edges, mapping.toDF("node", "one"), ["node"], "inner")
    relabeled = lookup(
        relabeled, mapping.toDF("neighbour", "other"), ["neighbour"], "inner"
    )
    endpoints = least("one", "other").alias("node"), greatest("one", "other").alias(
        "neighbour"
    )
    return relabeled.filter(col("one") != col("other")).select(*endpoints).distinct()


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            buffer.append(batch.slice(start, chunk_size))
            buffered_rows += len(buffer[-1])
            if buffered_rows >= chunk_size:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _merge_chunk(edges: pa.Table) -> pa.Table:
    """Map each ``node`` to the lowest-ranked node in its component, using only these edges."""
    endpoints = pa.chunked_array(
        edges["node"].chunks + edges["neighbour"].chunks
    ).combine_chunks()
    encoded = endpoints.dictionary_encode()
    node_ids = encoded.dictionary
    codes = encoded.indices.to_numpy()
    ranks = np.empty(len(node_ids), np.int64)
    ranks[codes] = np.concatenate([edges["node_rank"], edges["neighbour_rank"]])
    rank_order = np.argsort(ranks)
    sources, targets = np.split(np.argsort(rank_order)[codes], 2)

    parents = union_components(np.arange(len(node_ids)), sources, targets)

    nodes = np.unique(sources)
    root_codes = rank_order[parents[nodes]]
    columns = [
        node_ids.take(rank_order[nodes]),
        node_ids.take(root_codes),
        ranks[root_codes],
    ]
    return pa.table(columns, ["node", "component", "rank"])
