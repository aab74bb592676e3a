"""Term frequencies over text columns, used as input for word clouds.

`stop_words` is a DataFrame with a ``word`` column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, desc, explode, isnull, octet_length

from propensity.functions.text import terms
from propensity.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    split_by_hot_keys,
)
from propensity.operators.ranking import top_rows, top_rows_per_group
from propensity.operators.sketches import approx_frequent_items

# In a hash table or sort, exploded terms take about 10-20 times the size of the source text.
TEXT_BYTES_PER_TASK = 4 * 2**20


def _explode_terms(df: DataFrame, text: str, by: Sequence[str] = ()) -> DataFrame:
    return df.select(*by, explode(terms(text)).alias("term"))


def _remove_stop_words(df: DataFrame, stop_words: DataFrame) -> DataFrame:
    return df.join(stop_words, df["term"] == stop_words["word"], "left_anti")


def _count_occurrences(occurrences: DataFrame, by: Sequence[str]) -> DataFrame:
    return occurrences.groupBy(*by, "term").agg(count("*").alias("occurrences"))


def term_counts(
    df: DataFrame, text: str, stop_words: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``occurrences`` of each ``term`` per group.

    If the stop words can be broadcast, they are removed before aggregation to save memory.
    Otherwise they are joined after aggregation, when each term has one row per group. This avoids
    a skewed join, since stop words are the most frequent terms.
    """
    occurrences = _explode_terms(df, text, by)
    if is_broadcastable(stop_words):
        return _count_occurrences(
            _remove_stop_words(occurrences, broadcast(stop_words)), by
        )
    counts = _count_occurrences(occurrences, by)
    # Use an outer join, because the optimiser may push an anti join below the aggregate.
    joined = counts.join(stop_words, counts["term"] == stop_words["word"], "left")
    return joined.where(isnull("word")).select(*counts.columns)


def estimate_term_partitions(df: DataFrame, text: str) -> int:
    """Estimate the partitions needed for the terms, with the shuffle partitions as a minimum."""
    text_bytes = df.agg(F.sum(octet_length(text))).first()[0] or 0
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, math.ceil(text_bytes / TEXT_BYTES_PER_TASK))


def term_counts_per_key(
    df: DataFrame, text: str, stop_words: DataFrame, key: str, partitions: int
) -> DataFrame:
    """Compute `term_counts` for a high-cardinality key, such as the business ID.

    Rows in an input partition rarely share a key, so map-side aggregation would hold a row for
    nearly every word. Rows are therefore repartitioned by key into `partitions` partitions first.
    Hot keys are not repartitioned, as their terms repeat within any partition. `df` is scanned
    more than once.
    """
    regular_rows, hot_key_rows = split_by_hot_keys(df, [key])
    repartitioned = regular_rows.repartition(partitions, key)
    counts = term_counts(repartitioned, text, stop_words, [key])
    return counts.union(term_counts(hot_key_rows, text, stop_words, [key]))


def top_terms(
    df: DataFrame, text: str, stop_words: DataFrame, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `k` most frequent terms per group with ``rank``, breaking ties by code point."""
    counts = term_counts(df, text, stop_words, by)
    order_by = [desc("occurrences"), "term"]
    top_k = (
        top_rows_per_group(counts, by, k, order_by)
        if by
        else top_rows(counts, k, order_by)
    )
    return top_k.select(*by, "rank", "term", "occurrences")


def approx_frequent_terms(
    df: DataFrame, text: str, stop_words: DataFrame, one_in: int
) -> DataFrame:
    """Find terms with at least 1 / `one_in` of all occurrences, without shuffling the vocabulary.

    Returns ``term``, ``approx_occurrences`` and the exact ``total_occurrences``. See
    `approx_frequent_items` for the error bounds.
    """
    filtered_terms = _remove_stop_words(
        _explode_terms(df, text), broadcast_if_small(stop_words)
    )
    frequent_terms = approx_frequent_items(filtered_terms, "term", one_in)
    return frequent_terms.toDF("term", "approx_occurrences", "total_occurrences")
