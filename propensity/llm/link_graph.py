"""Personalised PageRank for large, skewed graphs, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from propensity.operators.joins import enrich_with_dimension, salted_join
from propensity.sources.scratch import checkpoint

# Each node's edges are salted into slices of about this size, so they can be spread across tasks.
EDGES_PER_SLICE = 2_000

_NODE_KEYS = ["graph", "node"]
_SLICE_KEYS = [*_NODE_KEYS, "slice"]


def personalised_pagerank(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the stationary distribution of a random walk that restarts at the seed nodes.

    `edges` has ``graph``, ``node`` and ``target``, and `seeds` has ``graph`` and ``node``. Neither
    may contain nulls, and both are deduplicated. Each ``graph`` is ranked independently within the
    same iterations. The walk follows a random edge with probability `damping`, and restarts
    otherwise or at a dangling node. Returns ``graph``, ``node`` and ``rank`` for the nodes reached;
    ranks sum to 1 per graph.

    Each seed starts with a residual of 1, which is propagated one hop per iteration. A graph has
    converged once all remaining iterations would add less than `tolerance` in total. The tolerance
    is absolute, so adding seeds never reduces how far each one propagates.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "The damping must lie in [0, 1) and the tolerance be positive."
        )
    edges = checkpoint(edges.select(*_NODE_KEYS, "target").distinct())
    degrees_df = checkpoint(edges.groupBy(*_NODE_KEYS).agg(count("*").alias("degree")))
    salted_edges_df = salted_join(
        edges, degrees_df, _NODE_KEYS, "target", "inner"
    ).select(
        *_NODE_KEYS, pmod(xxhash64("target"), _n_slices()).alias("slice"), "target"
    )
    # Partition and sort by the join keys once to avoid shuffling the edges in every iteration.
    salted_edges_df = (
        salted_edges_df.repartition(*_SLICE_KEYS)
        .sortWithinPartitions(*_SLICE_KEYS)
        .persist()
    )

    state = seeds.select(*_NODE_KEYS).distinct().withColumn("rank", lit(1.0))
    state = checkpoint(state.withColumn("moving", col("rank")))
    try:
        while _get_max_residual(state) * damping / (1 - damping) >= tolerance:
            state = checkpoint(
                _propagate_residuals(state, degrees_df, salted_edges_df, damping)
            )
    finally:
        salted_edges_df.unpersist()
    # Rank lost at dangling nodes would restart at the seeds, which scales all ranks equally.
    return _normalize_ranks(state.drop("moving"))


def _get_max_residual(state: DataFrame) -> float:
    """Return the largest total residual (``moving``) of any graph."""
    residuals_df = state.groupBy("graph").agg(F.sum("moving").alias("moving"))
    return residuals_df.agg(F.max("moving")).first()[0] or 0.0


def _n_slices() -> Column:
    return ceil(col("degree") / EDGES_PER_SLICE)


def _propagate_residuals(
    state: DataFrame, degrees_df: DataFrame, salted_edges_df: DataFrame, damping: float
) -> DataFrame:
    """Push residuals (``moving``) along outgoing edges and add the contributions to ``rank``."""
    active_nodes_df = state.where("moving > 0").join(degrees_df, _NODE_KEYS)
    messages_df = active_nodes_df.select(
        *_NODE_KEYS,
        explode(sequence(lit(0), _n_slices() - 1)).alias("slice"),
        (damping * col("moving") / col("degree")).alias("moving"),
    )
    contributions_df = salted_edges_df.join(messages_df, _SLICE_KEYS).select(
        "graph", col("target").alias("node"), col("moving").alias("rank"), "moving"
    )
    combined_df = contributions_df.unionByName(state.withColumn("moving", lit(0.0)))
    return combined_df.groupBy(*_NODE_KEYS).agg(
        F.sum("rank").alias("rank"), F.sum("moving").alias("moving")
    )


def _normalize_ranks(ranks_df: DataFrame) -> DataFrame:
    totals_df = ranks_df.groupBy("graph").agg(F.sum("rank").alias("total"))
    joined_df = enrich_with_dimension(
        ranks_df, checkpoint(totals_df), ["graph"], spread_by="node"
    )
    return joined_df.select("graph", "node", (col("rank") / col("total")).alias("rank"))
