"""TF-IDF vectorization that keeps the vocabulary in a DataFrame so it can be of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    isnotnull,
    log,
    sort_array,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
)

from propensity.functions.vectors import sparse_vector
from propensity.operators.joins import enrich_with_dimension
from propensity.operators.ranking import number_rows
from propensity.sources.scratch import checkpoint


def fit_vocabulary(counts_df: DataFrame, key: str) -> DataFrame:
    """Compute the ``slot`` and ``idf`` of each ``term``, given one row per `key` and term.

    With N distinct keys and a document frequency of d, ``idf`` is ln((N + 1) / (d + 1)). Slots are
    numbered from 0 by descending document frequency, with ties broken by code point.
    """
    num_docs = counts_df.select(key).distinct().count()
    doc_freq_df = counts_df.groupBy("term").agg(count("*").alias("users"))
    indexed_df = number_rows(doc_freq_df, [desc("users"), "term"], "slot", start=0)
    idf = log((num_docs + 1) / (col("users") + 1))
    return indexed_df.select("term", col("slot").cast("int"), idf.alias("idf"))


def compute_tfidf_weights(
    counts_df: DataFrame,
    vocabulary_df: DataFrame,
    key: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``slot`` and the TF-IDF ``weight`` to `counts_df`, dropping out-of-vocabulary terms.

    Weights are ``occurrences`` times ``idf``, L2-normalized per key unless all of its weights
    are 0. Joins that require a sort run in `partitions` tasks.
    """
    enriched_df = enrich_with_dimension(
        counts_df, vocabulary_df, ["term"], key, partitions
    )
    matched_df = enriched_df.where(isnotnull("slot"))
    tfidf_df = checkpoint(matched_df.withColumn("raw", col("occurrences") * col("idf")))
    norms_df = checkpoint(
        tfidf_df.groupBy(key).agg(sqrt(F.sum(col("raw") ** 2)).alias("norm"))
    )
    with_norms_df = enrich_with_dimension(
        tfidf_df, norms_df, [key], spread_by="term", partitions=partitions
    )
    weight = zeroifnull(try_divide("raw", "norm"))
    return with_norms_df.select(*counts_df.columns, "slot", weight.alias("weight"))


def build_tfidf_vectors(
    weights_df: DataFrame, vocabulary_df: DataFrame, key: str
) -> DataFrame:
    """Assemble `compute_tfidf_weights` output into one sparse ``features`` vector per key."""
    entries = sort_array(collect_list(struct("slot", col("weight").alias("value"))))
    entries_df = weights_df.groupBy(key).agg(entries.alias("entries"))
    return entries_df.select(
        key, sparse_vector(vocabulary_df.count(), col("entries")).alias("features")
    )
