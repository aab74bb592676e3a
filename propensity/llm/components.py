"""Connected components using union-find within partitions and graph contraction across them."""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by

from propensity.llm.arrays import mix64
from propensity.llm.batches import Batches, map_batches
from propensity.operators.joins import enrich_with_dimension
from propensity.sources.scratch import checkpoint

# Maximum Arrow batches a task buffers at once: one million edges at Spark's default batch size.
_BATCHES_PER_FOREST = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node in `edges` (two non-null long columns).

    A component is identified by one of its nodes. Each task runs union-find on its local edges. If
    a node gets different roots in different tasks, those roots are connected in a much smaller
    graph, which is solved recursively. No task needs to hold an entire component in memory.
    """
    roots = checkpoint(
        map_batches(
            edges.distinct(), _find_local_roots, "node long, root long, rank long"
        )
    )
    has_conflict = (F.min("root") != F.max("root")).alias("disputed")
    parents = checkpoint(
        roots.groupBy("node").agg(min_by("root", "rank").alias("parent"), has_conflict)
    )
    if parents.where("disputed").isEmpty():
        return parents.select("node", col("parent").alias("component"))
    root_edges = roots.join(parents.where("disputed"), "node").where("root != parent")
    merged = connected_components(root_edges.select("root", "parent"))
    joined = enrich_with_dimension(
        parents, merged.toDF("parent", "component"), ["parent"], "node"
    )
    return checkpoint(
        joined.select("node", coalesce("component", "parent").alias("component"))
    )


def _find_local_roots(batches: Batches) -> Batches:
    while buffered := list(islice(batches, _BATCHES_PER_FOREST)):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(buffered).columns]
        )
        # Choose roots in hash order so that even a path of increasing ids contracts quickly.
        ranks, first_idx, inverse = np.unique(
            mix64(endpoints.view(np.uint64)).view(np.int64),
            return_index=True,
            return_inverse=True,
        )
        nodes = endpoints[first_idx]
        root_idx = _union_find(*inverse.reshape(2, -1), len(ranks))
        yield pa.record_batch(
            {"node": nodes, "root": nodes[root_idx], "rank": ranks[root_idx]}
        )


def _union_find(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Find each node's smallest connected node using vectorized hooking and pointer jumping."""
    parent = np.arange(n_nodes)
    while (roots_differ := parent[src] != parent[dst]).any():
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent
