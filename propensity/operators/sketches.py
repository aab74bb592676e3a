"""Sketch-based approximate aggregations, for when exact counts would shuffle too much data.

Each task builds a sketch of its own rows. The sketches are merged in two stages, because a single
task cannot merge the output of a million upstream tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from propensity.functions.names import as_column, quoted
from propensity.operators.columns import aggregate_each, union_all
from propensity.sources.frames import local_frame

_MERGE_GROUPS = 512

# 2 ** 14 registers give a standard error of 0.8%.
_HYPERLOGLOG_BITS = 14

# A frequent-items sketch with m counters overcounts by at most 3.5 / m of the total item count.
_FREQUENT_ITEMS_ERROR = 3.5


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("_merge_group", spark_partition_id() % _MERGE_GROUPS)


def approx_distinct_counts(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the exact non-null ``value_count`` and the ``approx_distinct`` count per column."""
    columns = columns or df.columns

    def hash_column(name: str) -> Column:
        # Hash the values first: the HLL sketch supports few types and ignores empty strings.
        return when(isnotnull(quoted(name)), xxhash64(quoted(name)))

    def build_aggregates(name: str) -> list[Column]:
        return [
            count(quoted(name)).alias("value_count"),
            hll_sketch_agg(quoted(name), _HYPERLOGLOG_BITS).alias("sketch"),
        ]

    hashes = _with_merge_group(
        df.withColumns({name: hash_column(name) for name in columns})
    )
    partial_sketches = aggregate_each(
        hashes, columns, build_aggregates, "column_name", ["_merge_group"]
    )
    zero_counts = local_frame(
        df.sparkSession,
        [(name, 0) for name in columns],
        "column_name string, value_count long",
    )
    return (
        union_all([partial_sketches, zero_counts])
        .groupBy("column_name")
        .agg(
            F.sum("value_count").alias("value_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def approx_frequent_items(df: DataFrame, column: str, one_in: int) -> DataFrame:
    """Find the items that account for at least 1 / `one_in` of a column's non-null values.

    Returns ``item``, ``approx_count`` and the exact ``total``, with no false negatives. Counts are
    never underestimated and are overestimated by at most a quarter of the threshold, so items just
    below the threshold may also be returned.
    """
    num_counters = math.ceil(4 * _FREQUENT_ITEMS_ERROR * one_in)
    items = df.select(as_column(column).alias("item")).where(isnotnull("item"))
    partial_sketches = (
        _with_merge_group(items)
        .groupBy("_merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(item, {num_counters})").alias("sketch"),
            count("*").alias("total"),
        )
    )
    # Group by a constant so empty input yields no rows instead of a sketch with no item type.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    estimates = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {num_counters}))", "total"
    )
    frequent_items = estimates.where(col("count") * one_in >= col("total"))
    return frequent_items.withColumnRenamed("count", "approx_count")
