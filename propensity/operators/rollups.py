"""Rollups of activity logs to one row per entity.

These use partial (map-side) aggregation before the shuffle, so highly active entities do not
cause skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_sum

from propensity.functions.dates import WEEKDAYS
from propensity.operators.joins import attach_group_mean


def weekday_counts(
    df: DataFrame, key: str, time_col: str, total: str, prefix: str
) -> DataFrame:
    """Count rows per key, overall (`total`) and by weekday (``<prefix>mon`` to ``<prefix>sun``).

    All seven weekday columns are always present, with 0 for days without activity.
    """
    weekday = col("_weekday")
    weekday_aggs = [
        count_if(weekday == index).alias(prefix + day.lower())
        for index, day in enumerate(WEEKDAYS)
    ]
    weekdays_df = df.select(key, F.weekday(time_col).alias("_weekday"))
    return weekdays_df.groupBy(key).agg(count("*").alias(total), *weekday_aggs)


def activity_totals(
    df: DataFrame,
    keys: Sequence[str],
    counts: Mapping[str, str],
    sums: Mapping[str, str] | None = None,
    means: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute counts, sums and means per key. Each mapping is from output name to input column.

    Counting ``*`` counts rows, while counting a column counts its non-null values. Sums and means
    ignore nulls and return null if there are no values. Sums also return null on overflow.
    """
    return df.groupBy(*keys).agg(
        *[count(column).alias(name) for name, column in counts.items()],
        *[try_sum(column).alias(name) for name, column in (sums or {}).items()],
        *[avg(column).alias(name) for name, column in (means or {}).items()],
    )


def center_by_group(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    mean_col: str,
    centered_col: str,
    spread_by: str,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Add the group mean of `value_col` as `mean_col` and each row's deviation as `centered_col`.

    The deviation is 0 for single-value groups and null for null keys. See `attach_group_mean` for
    `spread_by` and `hot`.
    """
    with_mean_df = attach_group_mean(df, keys, value_col, mean_col, spread_by, hot)
    return with_mean_df.withColumn(centered_col, col(value_col) - col(mean_col))
