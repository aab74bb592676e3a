"""Summary statistics for segments, such as the two classes of a label or prediction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from propensity.functions.names import quoted
from propensity.functions.numbers import nan_to_null
from propensity.operators.columns import aggregate_each


def class_balance(df: DataFrame, label: str, *aggregates: Column) -> DataFrame:
    """Return ``rows``, ``share`` and any extra `aggregates` per `label` value, including null."""
    counts_df = df.groupBy(label).agg(count("*").alias("rows"), *aggregates)
    # The unpartitioned window is safe because there is only one row per class.
    return counts_df.withColumn(
        "share", col("rows") / F.sum("rows").over(Window.partitionBy())
    )


def segment_profile(
    df: DataFrame, by: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return ``rows``, ``value_count`` and ``mean_value`` per segment and ``feature``.

    Null and NaN are excluded from ``value_count`` and ``mean_value``.
    """

    def build_aggs(feature: str) -> list[Column]:
        value = nan_to_null(feature)
        return [
            count("*").alias("rows"),
            count(value).alias("value_count"),
            avg(value).alias("mean_value"),
        ]

    return aggregate_each(df, features, build_aggs, "feature", by)


def flag_shares(
    df: DataFrame, flags: Sequence[str], label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``rows``, ``percent`` and ``positives`` per segment, ``flag`` and ``flag_value``.

    ``percent`` is relative to the segment, and ``positives`` counts rows where `label` is 1.
    """
    long_df = df.unpivot([*by, label], list(map(quoted, flags)), "flag", "flag_value")
    counts_df = long_df.groupBy(*by, "flag", "flag_value").agg(
        count("*").alias("rows"), count_if(col(label) == 1).alias("positives")
    )
    percent = col("rows") * 100.0 / F.sum("rows").over(Window.partitionBy(*by, "flag"))
    return counts_df.select(
        *by, "flag", "flag_value", "rows", percent.alias("percent"), "positives"
    )
