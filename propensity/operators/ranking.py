"""Top-k and running totals that avoid sorting all rows in a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from propensity.sources.scratch import checkpoint

Ordering = Sequence[Column | str]

_GROUP_SALT_BUCKETS = 256


def top_rows(df: DataFrame, k: int, order_by: Ordering) -> DataFrame:
    """Return the top `k` rows by `order_by`, with a 1-based ``rank``.

    Each task keeps its local top `k`, so the window only processes the global top `k` rows.
    """
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("rank"), "*")


def top_rows_per_group(
    df: DataFrame, by: Sequence[str], k: int, order_by: Ordering
) -> DataFrame:
    """Return the top `k` rows per group by `order_by`, with a 1-based ``rank``.

    Rows are first ranked within salt buckets, which bounds the input to the final task regardless
    of group size. Spark also pushes both limits below the shuffles.
    """

    def keep_top_k(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return input_df.withColumn("rank", rank).where(col("rank") <= k)

    salt = pmod(F.hash(*df.columns), lit(_GROUP_SALT_BUCKETS))
    return keep_top_k(keep_top_k(df, *by, salt), *by)


def running_totals(
    df: DataFrame, order_by: Ordering, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``running_<column>`` and ``total_<column>`` for each of `columns`, grouped by `by`.

    The running sum includes the current row and follows `order_by`, which must be unique within
    a group. Null is treated as its own group.

    A window per group would sort the entire group in one task. Instead, rows are range-partitioned
    into roughly equal partitions. Running sums are computed within each partition, then offset by
    the group's total from the preceding partitions.
    """
    # Range boundaries are sampled, so checkpoint to keep them consistent across both uses below.
    ranged_df = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumns(
            {"_group": struct(*by) if by else lit(0), "_range": spark_partition_id()}
        )
    )
    range_window = Window.partitionBy("_group", "_range").orderBy(*order_by)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_sums = {
        f"running_{c}": zeroifnull(f"_before_{c}") + F.sum(c).over(running_window)
        for c in columns
    }
    totals = {
        f"total_{c}": coalesce(f"_total_{c}", F.sum(c).over(full_window))
        for c in columns
    }
    # Hash partitioning would assign several ranges to some tasks and leave others idle.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = ranged_df.repartitionById(num_partitions, "_range")
    offsets_df = broadcast(_cross_partition_totals(ranged_df, columns))
    joined_df = repartitioned_df.join(offsets_df, ["_group", "_range"], "left")
    return joined_df.withColumns(running_sums | totals).select(
        *df.columns, *running_sums, *totals
    )


def _cross_partition_totals(ranged_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return per-partition offsets and group totals for groups that span range partitions.

    Only a partition's first and last groups can cross a boundary, so the result has at most two
    rows per partition.
    """
    subtotals_df = ranged_df.groupBy("_group", "_range").agg(
        *[F.sum(c).alias(c) for c in columns]
    )
    group_window = Window.partitionBy("_group").orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return subtotals_df.select(
        "_group",
        "_range",
        count("*").over(full_window).alias("_ranges"),
        *[F.sum(c).over(preceding_window).alias(f"_before_{c}") for c in columns],
        *[F.sum(c).over(full_window).alias(f"_total_{c}") for c in columns],
    ).where(col("_ranges") > 1)


def number_rows(
    df: DataFrame,
    order_by: Ordering,
    output_col: str,
    by: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Assign consecutive row numbers per group by `order_by`, scaling to groups of any size."""
    counts_df = running_totals(df.withColumn("ones", lit(1)), order_by, ["ones"], by)
    return counts_df.select(
        *df.columns, (col("running_ones") + (start - 1)).alias(output_col)
    )
