"""Find verified similarity edges in candidate buckets without enumerating every pair in a bucket.

`sets` is a materialized table of ``node``, ``size``, ``shingles`` and the two bitmaps from
`build_parity_bitmaps`. Every filter here is exact: a pair is pruned only if it cannot reach the
threshold or is already connected.

Bucket and shingle keys can be heavily skewed. Sizes are therefore computed by partial aggregation,
and both sides of a join on such a key are materialized first so that adaptive query execution can
split skewed partitions.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from propensity.llm.arrays import RaggedArray, sizes_to_offsets
from propensity.llm.components import connected_components
from propensity.operators.joins import broadcast_if_small
from propensity.sources.scratch import checkpoint

COARSE_WORDS = 16
# Maximum comparisons per member for a bucket to be compared directly, without prefix filtering.
DIRECT_PROBES = 32
# Target number of a group's members per task, on each side of the comparison.
TILE_ROWS = 256
# Target number of pairs verified against each replica of a full set.
PAIRS_PER_SALT = 64


def build_parity_bitmaps(sets: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
    """Build two parity bitmaps per set; every element flips one bit in each.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference. The ``coarse`` bitmap has a fixed length and is fast to compare. The ``fine`` bitmap
    has a power-of-two word count, with at least one bit per element, so it remains selective for
    long documents.
    """

    def build_bitmaps(n_words: np.ndarray) -> RaggedArray:
        offsets = sizes_to_offsets(n_words)
        row_ids = sets.owners
        bit_indices = 64 * offsets[row_ids] + sets.values.view(np.int64) % (
            64 * n_words[row_ids]
        )
        parity = np.bincount(bit_indices, minlength=64 * offsets[-1]) & 1
        return RaggedArray(np.packbits(parity).view(np.uint64), offsets)

    exponents = np.ceil(np.log2(np.maximum(sets.sizes / 64, 1))).astype(int)
    return build_bitmaps(np.full(sets.n_rows, COARSE_WORDS)), build_bitmaps(
        2**exponents
    )


def group_similar_sets(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``component`` of each linked ``node``, as if all pairs in a bucket were verified.

    `members` has ``bucket``, ``node`` and the bucket's ``leader``. Each node is first verified
    against its leaders, which connects a near-duplicate cluster of any size in linear time. Only
    buckets that still span multiple components need a second pass.
    """
    labels = connected_components(
        _verify_pairs(_find_leader_pairs(members, sets, threshold), sets, threshold)
    )
    labelled = members.join(broadcast_if_small(labels), "node", "left").select(
        "bucket", "node", coalesce("component", "node").alias("component")
    )
    unresolved = _with_probes(labelled.withColumn("leading", lit(True)))
    max_probes = unresolved.agg(F.max("probes")).first()[0]
    if max_probes is None:
        return labels
    groups = unresolved.where(col("probes") <= DIRECT_PROBES)
    if max_probes > DIRECT_PROBES:
        oversized = unresolved.where(col("probes") > DIRECT_PROBES).select(
            "node", "component"
        )
        groups = groups.union(
            _with_probes(
                _bucket_by_rare_shingles(oversized.distinct(), sets, threshold)
            )
        )
    new_edges = _verify_pairs(
        _find_probe_pairs(groups, sets, threshold), sets, threshold
    )
    return connected_components(labels.union(new_edges))


def _prefix_other_columns(df: DataFrame, *join_keys: str) -> DataFrame:
    """Prefix all columns except `join_keys` with ``other_``, for the second side of a pair."""
    return df.toDF(
        *[name if name in join_keys else f"other_{name}" for name in df.columns]
    )


def _meets_threshold(difference: Column, threshold: Fraction) -> Column:
    """Check the Jaccard threshold for a pair whose symmetric difference has size `difference`."""
    numerator, denominator = threshold.as_integer_ratio()
    total_size = col("size") + col("other_size")
    return difference.cast("long") * (denominator + numerator) <= total_size * (
        denominator - numerator
    )


def _passes_lower_bounds(threshold: Fraction) -> Column:
    """Check three lower bounds on a pair's symmetric difference, cheapest first."""
    size_diff = F.abs(col("size") - col("other_size"))
    coarse_distance = sum(
        bit_count(col("coarse")[word].bitwiseXOR(col("other_coarse")[word]))
        for word in range(COARSE_WORDS)
    )
    return reduce(
        and_,
        [
            _meets_threshold(bound, threshold)
            for bound in (size_diff, coarse_distance, _fine_hamming_distance())
        ],
    )


def _fine_hamming_distance() -> Column:
    """Return the fine bitmaps' Hamming distance, XOR-folding one in half if it is twice as long."""
    bitmaps = col("fine"), col("other_fine")
    min_len = least(*map(size, bitmaps))
    max_len = greatest(*map(size, bitmaps))

    def add_word_distance(acc: Column, word_idx: Column) -> Column:
        words = [
            zeroifnull(get(bitmap, i))
            for bitmap in bitmaps
            for i in (word_idx, word_idx + min_len)
        ]
        return acc + bit_count(reduce(lambda a, b: a.bitwiseXOR(b), words))

    distance = aggregate(sequence(lit(0), min_len - 1), lit(0), add_word_distance)
    return when(max_len <= 2 * min_len, distance).otherwise(0)


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the `pairs` whose exact Jaccard similarity meets the threshold.

    The join is salted because a single ``other_node`` can appear in a very large number of pairs.
    """
    pairs = checkpoint(pairs)
    full_sets = sets.select("node", "size", "shingles")
    n_salts = ceil(count("*") / PAIRS_PER_SALT).alias("shares")
    salt_counts = broadcast_if_small(
        checkpoint(pairs.groupBy("other_node").agg(n_salts))
    )
    salt = pmod(xxhash64("node"), col("shares")).alias("share")
    salted_pairs = checkpoint(
        pairs.join(salt_counts, "other_node").select("node", "other_node", salt)
    )
    all_salts = explode(sequence(lit(0), col("shares") - 1))
    replicated = (
        _prefix_other_columns(full_sets)
        .join(salt_counts, "other_node")
        .withColumn("share", all_salts)
    )
    joined = full_sets.join(broadcast_if_small(salted_pairs), "node").join(
        replicated, ["other_node", "share"]
    )
    overlap = size(array_intersect("shingles", "other_shingles")).cast("long")
    is_similar = _meets_threshold(
        col("size") + col("other_size") - 2 * overlap, threshold
    )
    return joined.where(is_similar).select("node", "other_node")


def _find_leader_pairs(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each node with its bucket leaders, keeping pairs that pass the lower-bound filters."""
    non_leaders = members.where(col("node") != col("leader"))
    pairs = non_leaders.select("node", col("leader").alias("other_node")).distinct()
    bitmaps = sets.drop("shingles")
    joined = pairs.join(bitmaps, "node").join(
        _prefix_other_columns(bitmaps), "other_node"
    )
    return joined.where(_passes_lower_bounds(threshold)).select("node", "other_node")


def _with_probes(members: DataFrame) -> DataFrame:
    """Flag as ``probe`` the members to compare with their whole bucket; drop buckets with none.

    Every missing edge has an endpoint outside the bucket's largest component, and also a
    ``leading`` endpoint. Probing either kind of member finds all such edges, so the less frequent
    kind is used.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        count("*").alias("part"), count_if("leading").alias("leads")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.sum("part").alias("members"),
        F.sum("leads").alias("leads"),
        (F.sum("part") - F.max("part")).alias("outsiders"),
        max_by("component", "part").alias("largest"),
    )
    unresolved = bucket_stats.withColumn("probes", least("leads", "outsiders")).where(
        "probes > 0"
    )
    is_probe = when(col("leads") < col("outsiders"), col("leading")).otherwise(
        col("component") != col("largest")
    )
    joined = members.join(checkpoint(unresolved), "bucket")
    return checkpoint(
        joined.select(
            "bucket", "node", "component", "members", "probes", is_probe.alias("probe")
        )
    )


def _bucket_by_rare_shingles(
    nodes: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Assign `nodes` to one bucket for each of their rarest shingles (prefix filtering).

    A pair only needs to be compared at its rarest shared shingle, and its overlap is bounded by
    the number of a node's shingles that are at least as frequent. A node is ``leading`` if this
    bound meets the threshold against a set of its own size, which always holds for the smaller of
    two similar sets. A node stays in a bucket if the bound meets the threshold against the bucket's
    smallest leading set. Documents that share only boilerplate are not leading at any boilerplate
    shingle, so their oversized buckets are pruned.
    """
    numerator, denominator = threshold.as_integer_ratio()
    postings = sets.join(broadcast_if_small(checkpoint(nodes)), "node").select(
        explode("shingles").alias("bucket"), "node", "component", "size"
    )
    shared_shingles = checkpoint(postings.groupBy("bucket").count().where("count > 1"))
    # Rank by descending frequency so that omitting unshared shingles, which produce no pairs, does
    # not shift the ranks.
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "bucket")
    )
    ranked = postings.join(shared_shingles, "bucket").withColumn(
        "place", rank.cast("long")
    )

    def can_meet_threshold(other_size: Column) -> Column:
        return (
            col("place") * (denominator + numerator)
            >= (col("size") + other_size) * numerator
        )

    prefixes = ranked.where(col("place") * denominator >= col("size") * numerator)
    prefixes = checkpoint(
        prefixes.withColumn("leading", can_meet_threshold(col("size")))
    )
    min_leading_sizes = checkpoint(
        prefixes.where("leading").groupBy("bucket").agg(F.min("size").alias("smallest"))
    )
    candidates = prefixes.join(min_leading_sizes, "bucket").where(
        can_meet_threshold(col("smallest"))
    )
    return checkpoint(candidates.select("bucket", "node", "component", "leading"))


def _find_probe_pairs(
    groups: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return cross-component (probe, member) pairs that pass the lower-bound filters."""

    def count_tiles(count_col: str) -> Column:
        return ceil(col(count_col) / TILE_ROWS)

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.select(
            "bucket",
            pmod(xxhash64("node"), count_tiles(side)).alias(f"{side}_tile"),
            explode(sequence(lit(0), count_tiles(other_side) - 1)).alias(
                f"{other_side}_tile"
            ),
            *("node", "component", "size", "coarse", "fine"),
        )

    with_bitmaps = groups.join(sets.drop("shingles"), "node")
    join_keys = ["bucket", "members_tile", "probes_tile"]
    probes = _prefix_other_columns(
        assign_tiles(with_bitmaps.where("probe"), "probes", "members"), *join_keys
    )
    joined = assign_tiles(with_bitmaps, "members", "probes").join(probes, join_keys)
    candidates = joined.where(
        (col("component") != col("other_component")) & _passes_lower_bounds(threshold)
    )
    node_cols = ["node", "other_node"]
    return (
        candidates.select(least(*node_cols), greatest(*node_cols))
        .toDF(*node_cols)
        .distinct()
    )
