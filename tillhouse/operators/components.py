"""Connected components by iterative graph contraction.

In each iteration, every task merges the nodes connected by the edges in its partition. When tasks assign different
roots to a node, those roots form the edges of a smaller graph for the next iteration. Roots are chosen by a hash
that is reseeded every iteration, which shrinks any graph, including long chains, by a constant factor on average
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import not_null
from tillhouse.operators.skew import salted_join
from tillhouse.storage.scratch import materialize

# Approximate number of edges a task holds in memory at a time.
EDGES_PER_CHUNK = 1_000_000


def group_by_shared_keys(
    node_keys: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Group nodes that share a key, directly or transitively.

    Args:
        node_keys: Rows of ``node`` and its key, ``mark``. Duplicates are allowed. Null keys do not link nodes.

    Returns:
        One row per ``node`` with ``group`` (the smallest node in its group) and ``group_size``.
    """
    distinct_df = materialize(node_keys.select("node", "mark").distinct())
    by_key = distinct_df.filter(not_null("mark")).groupBy("mark")
    shared_keys = materialize(
        by_key.agg(F.min("node").alias("other"), F.count("*").alias("count")).filter(
            "count > 1"
        )
    )
    # Linking each node to the smallest node with the same key needs one edge per node rather than one per pair.
    edges = salted_join(
        distinct_df, shared_keys.drop("count"), ["mark"], key_rows=shared_keys
    ).filter("node != other")
    members = connected_components(edges.select("node", "other"), edges_per_chunk)

    groups = members.groupBy("component").agg(
        F.min("node").alias("group"), F.count("*").alias("count")
    )
    labelled = salted_join(members, groups, ["component"], key_rows=groups)
    return (
        distinct_df.select("node")
        .distinct()
        .join(labelled, "node", "left")
        .select(
            "node",
            F.coalesce("group", "node").alias("group"),
            F.coalesce("count", F.lit(1)).alias("group_size"),
        )
    )


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK, seed: int = 0
) -> DataFrame:
    """Return one row per ``node`` in ``edges`` (``node``, ``other``), with its root node as ``component``."""
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), c).alias("rank"), F.col(c).alias("id"))
        for c in edges.columns
    ]
    high = F.greatest(*endpoints)
    low = F.least(*endpoints)
    ranked = edges.distinct().select(
        high.id.alias("high"), low.id.alias("low"), high.rank, low.rank
    )
    ranked = materialize(ranked.toDF("high", "low", "high_rank", "low_rank"))
    node_type = edges.schema["node"].dataType.simpleString()
    merge_chunks = _make_chunk_merger(edges_per_chunk)
    root_schema = f"node {node_type}, root {node_type}"
    if ranked.count() <= edges_per_chunk:
        # The graph fits in a single chunk, so there can be no conflicting roots.
        return materialize(
            ranked.coalesce(1)
            .mapInArrow(merge_chunks, root_schema)
            .toDF("node", "component")
        )
    # Mostly colocates a node's edges but splits high-degree nodes. Any partitioning of the edges is correct.
    local_roots = ranked.hint("rebalance", "high").mapInArrow(merge_chunks, root_schema)
    # A node has at most one root per chunk.
    merged = materialize(
        local_roots.groupBy("node").agg(
            F.sort_array(F.collect_set("root")).alias("roots")
        )
    )

    parents = merged.select("node", F.col("roots")[0].alias("component"))
    conflicts = merged.filter(F.size("roots") > 1)
    if conflicts.isEmpty():
        return parents
    root_edges = conflicts.select(
        F.col("roots")[0].alias("node"), F.explode("roots").alias("other")
    )
    root_components = connected_components(
        root_edges.filter("node != other"), edges_per_chunk, seed + 1
    )
    resolved = salted_join(
        parents, root_components.toDF("component", "top"), ["component"], "left"
    )
    return materialize(
        resolved.select("node", F.coalesce("top", "component").alias("component"))
    )


def _make_chunk_merger(
    edges_per_chunk: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that maps each node to the lowest-ranked node reachable within its chunk."""

    def find_roots(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            [*chunk["high"].chunks, *chunk["low"].chunks]
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        rank = np.empty(len(endpoints.dictionary), dtype=np.int64)
        rank[codes] = np.concatenate(
            [chunk["high_rank"].to_numpy(), chunk["low_rank"].to_numpy()]
        )
        by_rank = np.argsort(rank)
        left, right = np.argsort(by_rank)[codes].reshape(2, -1)
        root = np.arange(len(rank))
        while (unmerged := root[left] != root[right]).any():
            left = root[left[unmerged]]
            right = root[right[unmerged]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
        nodes = endpoints.dictionary.take(by_rank)
        return pa.record_batch({"node": nodes, "root": nodes.take(root)})

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_chunk:
                yield find_roots(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield find_roots(pa.Table.from_batches(buffer))

    return merge_chunks
