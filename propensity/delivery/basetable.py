"""Build the basetable, a wide feature table with one row per business."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, when

from propensity.delivery import features
from propensity.delivery.categories import BUCKET_FLAGS
from propensity.delivery.features import CHECKIN_COUNTS, CUTOFF, REVIEW_MEANS
from propensity.delivery.labels import LABEL, delivery_labels
from propensity.delivery.tables import KEY, Sources
from propensity.operators.cleaning import Day, assign_split
from propensity.operators.columns import cast_columns
from propensity.operators.joins import join_on_key
from propensity.operators.segments import class_balance

SEED = 123
SPLIT_WEIGHTS = {"train": 0.7, "test": 0.3}

CATEGORICAL_FEATURES = ("city", "state")
NUMERIC_FEATURES = (
    "stars",
    "review_count_bus",
    "is_open",
    *BUCKET_FLAGS.values(),
    *CHECKIN_COUNTS,
    "tip_count",
    "tip_compliments_total",
    "review_count_rev",
    *REVIEW_MEANS,
)
COLUMNS = (KEY, *CATEGORICAL_FEATURES, *NUMERIC_FEATURES, LABEL)


def build_activity_features(sources: Sources, cutoff: Day = CUTOFF) -> list[DataFrame]:
    """Build the check-in, tip and review feature tables."""
    return [
        features.checkin_features(sources.checkin, cutoff),
        features.tip_features(sources.tip, cutoff),
        features.review_features(sources.review, cutoff),
    ]


def fill_missing_activity_counts(df: DataFrame) -> DataFrame:
    """Fill counts with 0 where a left join found no activity aggregates. Means remain null."""
    compliments = when(isnull("tip_count"), 0).otherwise(col("tip_compliments_total"))
    count_columns = [*CHECKIN_COUNTS, "tip_count", "review_count_rev"]
    return df.withColumn("tip_compliments_total", compliments).fillna(0, count_columns)


def conform_to_basetable_schema(df: DataFrame) -> DataFrame:
    """Select the basetable columns and cast bigint and decimal to int. Overflows become null."""
    dtypes = dict(df.dtypes)
    columns = [name for name in COLUMNS if name in dtypes]
    integer_columns = [
        name for name in columns if dtypes[name].startswith(("bigint", "decimal"))
    ]
    return cast_columns(df, dict.fromkeys(integer_columns, "int")).select(*columns)


def filter_active_businesses(df: DataFrame) -> DataFrame:
    """Filter outer-joined activity aggregates to rows with a recent check-in, tip and review."""
    return df.where("count_checkin > 0 and tip_count > 0 and review_count_rev > 0")


def join_features(sources: Sources, cutoff: Day, how: str) -> DataFrame:
    """Join businesses to their activity features and label with an ``inner`` or ``left`` join."""
    business_features = features.business_features(
        sources.business, sources.category_bucket
    )
    right_dfs = [
        *build_activity_features(sources, cutoff),
        delivery_labels(sources.lockdown),
    ]
    return join_on_key(business_features, right_dfs, KEY, how)


def delivery_basetable(sources: Sources, cutoff: Day = CUTOFF) -> DataFrame:
    """Build the basetable for businesses with a lockdown report and all recent activity types."""
    return conform_to_basetable_schema(join_features(sources, cutoff, "inner"))


def build_full_coverage_basetable(sources: Sources, cutoff: Day = CUTOFF) -> DataFrame:
    """Build the basetable for all businesses, even those without recent activity or a label."""
    return conform_to_basetable_schema(
        fill_missing_activity_counts(join_features(sources, cutoff, "left"))
    )


def filter_labelled(basetable: DataFrame) -> DataFrame:
    """Return rows with a non-null label."""
    return basetable.where(isnotnull(LABEL))


def with_split(businesses: DataFrame) -> DataFrame:
    """Add a ``split`` column (``train`` or ``test``) that is consistent across all jobs."""
    return assign_split(businesses, KEY, SPLIT_WEIGHTS, SEED)


def compute_label_distribution(basetable: DataFrame) -> DataFrame:
    """Compute the business count, share and per-split counts for each label, including null."""
    split_counts = {
        f"{name}_businesses": count_if(col("split") == name) for name in SPLIT_WEIGHTS
    }
    count_exprs = (count.alias(column) for column, count in split_counts.items())
    distribution_df = class_balance(with_split(basetable), LABEL, *count_exprs)
    return distribution_df.select(
        LABEL, col("rows").alias("businesses"), "share", *split_counts
    )


def round_centered_mean(basetable: DataFrame) -> DataFrame:
    """Round ``star_centered_mean`` to nine decimal places.

    Floating-point error depends on summation order. Without rounding, rankings and tree splits
    would treat equal values as distinct and vary between runs.
    """
    return basetable.withColumn("star_centered_mean", F.round("star_centered_mean", 9))
