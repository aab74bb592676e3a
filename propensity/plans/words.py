"""Term frequency and TF-IDF jobs for tip and review text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from propensity.delivery.basetable import with_split
from propensity.delivery.features import CUTOFF, filter_recent_activity
from propensity.delivery.labels import get_known_labels
from propensity.delivery.tables import KEY, read_table
from propensity.ml.tfidf import (
    fit_vocabulary,
    build_tfidf_vectors,
    compute_tfidf_weights,
)
from propensity.operators.cleaning import Day
from propensity.operators.columns import union_all
from propensity.operators.joins import salted_join
from propensity.operators.terms import (
    approx_frequent_terms,
    term_counts_per_key,
    estimate_term_partitions,
    top_terms,
)
from propensity.sources.parquet import write_and_read
from propensity.sources.scratch import checkpoint, scratch_folder


def tip_top_terms(
    spark: SparkSession, data_dir: str, k: int = 200, cutoff: Day = CUTOFF
) -> DataFrame:
    """Return the `k` most frequent terms in recent tips, for use in a word cloud."""
    tips = filter_recent_activity(read_table(spark, data_dir, "tip"), cutoff)
    return top_terms(tips, "text", read_table(spark, data_dir, "stop_word"), k)


def review_terms_by_label(
    spark: SparkSession, data_dir: str, k: int = 200, cutoff: Day = CUTOFF
) -> DataFrame:
    """Return the `k` most frequent terms in recent reviews for each delivery label."""
    reviews = filter_recent_activity(read_table(spark, data_dir, "review"), cutoff)
    labels = get_known_labels(read_table(spark, data_dir, "lockdown"))
    labelled_df = salted_join(
        reviews, labels, [KEY], spread_by="review_id", how="inner"
    )
    return top_terms(
        labelled_df, "text", read_table(spark, data_dir, "stop_word"), k, by=["label"]
    )


def approx_review_terms(
    spark: SparkSession, data_dir: str, one_in: int = 1_000
) -> DataFrame:
    """Return approximate counts of frequent terms in all reviews, for very large vocabularies."""
    reviews, stop_words = (
        read_table(spark, data_dir, table) for table in ("review", "stop_word")
    )
    return approx_frequent_terms(reviews, "text", stop_words, one_in)


def business_text_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vocabulary_path: str | None = None,
    cutoff: Day = CUTOFF,
) -> DataFrame:
    """Compute TF-IDF weights per business and term from recent tips and reviews.

    The vocabulary and IDF weights are fitted on the training set only. Writes ``vocabulary`` and
    ``vectors`` to `output_dir`, with one vector per business that has an in-vocabulary term. To
    encode new text consistently, pass an earlier run's vocabulary as `vocabulary_path`, which
    skips fitting.
    """
    output_dir = output_dir or scratch_folder(spark, "text-features")
    source_dfs = [read_table(spark, data_dir, table) for table in ("tip", "review")]
    texts = filter_recent_activity(union_all(source_dfs).where(isnotnull(KEY)), cutoff)
    stop_words = read_table(spark, data_dir, "stop_word")
    texts = checkpoint(texts.select(KEY, "text"))
    partitions = estimate_term_partitions(texts, "text")
    counts = checkpoint(
        with_split(term_counts_per_key(texts, "text", stop_words, KEY, partitions))
    )
    if vocabulary_path:
        vocabulary = spark.read.parquet(vocabulary_path)
    else:
        fitted_vocabulary = fit_vocabulary(counts.where(col("split") == "train"), KEY)
        vocabulary = write_and_read(fitted_vocabulary, f"{output_dir}/vocabulary")
    weights = compute_tfidf_weights(counts, vocabulary, KEY, partitions)
    with_split(build_tfidf_vectors(weights, vocabulary, KEY)).write.parquet(
        f"{output_dir}/vectors"
    )
    return weights.select(KEY, "split", "term", "slot", "occurrences", "weight")
