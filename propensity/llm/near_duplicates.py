"""Near-duplicate detection: SuperMinHash, LSH banding, exact verification and union-find grouping."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, isnull, struct, when

from propensity.llm.arrays import RaggedArray
from propensity.llm.batches import make_text_udf
from propensity.llm.columns import (
    join_document_results,
    document_key,
    text_or_empty,
    make_temp_column_name,
)
from propensity.llm.set_links import group_similar_sets, build_parity_bitmaps
from propensity.llm.superminhash import compute_band_keys, compute_signatures
from propensity.llm.words import hash_ngrams, hash_words
from propensity.operators.joins import enrich_with_dimension
from propensity.sources.scratch import checkpoint, scratch_table

# Computing signatures holds a slot permutation per shingle in memory, up to 40x the text size.
_SLICE_BYTES = 2**19


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A document is represented by its set of `shingle_words`-word shingles, or by a single shingle
    if it is shorter. Two documents match if their Jaccard similarity is at least `threshold`. The
    false negative rate at similarity s is about ``(1 - s**band_rows) ** bands``: by default 5e-6
    at 0.8 and 6e-9 at 0.85. Lower thresholds need fewer rows per band.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_rows: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                f"The threshold must lie in (0, 1] and all sizes be positive: {self}"
            )

    def shingles(self, texts: pa.Array) -> RaggedArray:
        return hash_ngrams(
            hash_words(texts), self.shingle_words, keep_short=True
        ).distinct()


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` for each row of `docs`.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` flags the
    rows with that id. A text without words never matches. Rows that share an id are treated as
    separate documents. Null ids sort last, so ``component_id`` is null only if all ids in the
    component are null.
    """
    groups_df = _assign_duplicate_groups(docs, similarity, id_column, text)
    return groups_df.select(
        col("key.id").alias(id_column),
        "n_shingles",
        col("first_key.id").alias("component_id"),
        col("key.id").eqNullSafe(col("first_key.id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per group from `find_near_duplicate_groups`.

    Rows with the same id and text are deduplicated even if they have no words.
    """
    keep_column = make_temp_column_name()
    key_column = make_temp_column_name()
    groups_df = _assign_duplicate_groups(docs, similarity, id_column, text)
    key_counts_df = groups_df.groupBy(
        "key", (col("key") == col("first_key")).alias(keep_column)
    ).count()
    duplicate_keys_df = scratch_table(
        key_counts_df.where(~col(keep_column) | (col("count") > 1)).drop("count")
    )
    key = document_key(id_column, text)
    flagged_df = join_document_results(docs, key, duplicate_keys_df)
    unique_df = flagged_df.where(isnull(keep_column)).drop(keep_column)
    if duplicate_keys_df.where(keep_column).isEmpty():
        return unique_df
    deduplicated_df = (
        flagged_df.where(keep_column)
        .withColumn(key_column, key)
        .dropDuplicates([key_column])
    )
    return unique_df.union(deduplicated_df.drop(keep_column, key_column))


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, id_column: str, text: str
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and its group's canonical key (``first_key``)."""
    texts_df = docs.select(
        document_key(id_column, text).alias("key"), text_or_empty(text).alias("text")
    )
    hashed_df = scratch_table(_compute_lsh_buckets(texts_df, similarity))
    candidates_df = _find_candidate_buckets(hashed_df.where("n_shingles > 0"))
    shingles_df = _recompute_shingle_sets(
        texts_df, hashed_df, candidates_df, similarity
    )
    labels_df = group_similar_sets(
        candidates_df, shingles_df, Fraction(similarity.threshold).limit_denominator()
    )

    component = when(col("n_shingles") > 0, coalesce("component", "node"))
    labelled_df = enrich_with_dimension(hashed_df, labels_df, ["node"], "key")
    labelled_df = labelled_df.withColumn("component", component)
    first_key = F.min(struct(isnull("key.id"), "key"))["key"].alias("first_key")
    groups_df = labelled_df.groupBy("component").agg(
        first_key, count("*").alias("rows")
    )
    canonical_keys_df = checkpoint(groups_df.where("rows > 1").drop("rows"))
    joined_df = enrich_with_dimension(
        labelled_df, canonical_keys_df, ["component"], "key"
    )
    return joined_df.select(
        "key", "n_shingles", coalesce("first_key", "key").alias("first_key")
    )


def _compute_lsh_buckets(
    texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, ``buckets`` and shingle set hash (``node``).

    Identical sets therefore map to a single node, regardless of how many rows contain them.
    """

    def hash_batch(batch: pa.Array) -> tuple:
        shingle_sets = similarity.shingles(batch)
        node_ids = [
            xxhash.xxh3_64_intdigest(shingle_sets.row(i)) - 2**63
            for i in range(shingle_sets.n_rows)
        ]
        signatures = compute_signatures(
            shingle_sets, similarity.bands * similarity.band_rows, similarity.seed
        )
        return (
            shingle_sets.sizes,
            compute_band_keys(signatures, similarity.bands).to_arrow(),
            node_ids,
        )

    lsh_udf = make_text_udf(
        hash_batch, "n_shingles long, buckets array<long>, node long", _SLICE_BYTES
    )
    return texts_df.select("key", lsh_udf("text").alias("signed")).select(
        "key", "signed.*"
    )


def _find_candidate_buckets(hashed_df: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and the bucket's ``leader`` for buckets with at least two nodes.

    The leader is the node with the most collisions across all its buckets. Among near-duplicates,
    that node is closest to the original, so it matches the most other nodes.
    """
    entries_df = hashed_df.select("node", explode("buckets").alias("bucket"))
    # Materialize both sides of the join so that adaptive query execution can split skewed buckets.
    bucket_sizes_df = checkpoint(
        entries_df.groupBy("bucket").count().where("count > 1")
    )
    n_collisions = F.sum("count").over(Window.partitionBy("node")).alias("company")
    members_df = checkpoint(
        entries_df.join(bucket_sizes_df, "bucket")
        .distinct()
        .select("bucket", "node", n_collisions)
    )
    leader = F.max(struct("company", "node"))["node"].alias("leader")
    leaders_df = (
        members_df.groupBy("bucket")
        .agg(leader, count("*").alias("nodes"))
        .where("nodes > 1")
    )
    return checkpoint(
        members_df.join(checkpoint(leaders_df), "bucket").select(
            "bucket", "node", "leader"
        )
    )


def _recompute_shingle_sets(
    texts_df: DataFrame,
    hashed_df: DataFrame,
    candidates_df: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Recompute shingles for one text per candidate node, which is cheaper than storing all sets."""

    def shingle_batch(batch: pa.Array) -> tuple:
        shingle_sets = similarity.shingles(batch)
        return shingle_sets.sizes, *[
            array.to_arrow()
            for array in (shingle_sets, *build_parity_bitmaps(shingle_sets))
        ]

    node_keys_df = hashed_df.groupBy("node").agg(F.min("key").alias("key"))
    candidate_keys_df = checkpoint(
        node_keys_df.join(candidates_df.select("node").distinct(), "node")
    )
    candidate_texts_df = join_document_results(
        texts_df, col("key"), candidate_keys_df, "inner"
    ).dropDuplicates(["node"])
    schema = "size long, shingles array<long>, coarse array<long>, fine array<long>"
    shingles_df = candidate_texts_df.select(
        "node", make_text_udf(shingle_batch, schema)("text").alias("set")
    )
    return scratch_table(shingles_df.select("node", "set.*"))
