"""Jobs that build features, labels and the basetable from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from propensity.delivery import basetable, features, labels
from propensity.delivery.features import CUTOFF
from propensity.delivery.tables import KEY, Sources, read_table
from propensity.functions.dates import weekday_name
from propensity.operators.cleaning import Day, filter_period


def delivery_basetable(
    spark: SparkSession, data_dir: str, cutoff: Day = CUTOFF
) -> DataFrame:
    """Build the 29-column basetable of recently active businesses with a lockdown report."""
    return basetable.delivery_basetable(Sources.read(spark, data_dir), cutoff)


def full_coverage_basetable(
    spark: SparkSession, data_dir: str, cutoff: Day = CUTOFF
) -> DataFrame:
    """Build the basetable for all businesses, filling missing activity counts with 0."""
    return basetable.build_full_coverage_basetable(
        Sources.read(spark, data_dir), cutoff
    )


def business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from the business table, one-hot encoding the first category's bucket."""
    return features.business_features(
        read_table(spark, data_dir, "business"),
        read_table(spark, data_dir, "category_bucket"),
    )


def checkin_features(
    spark: SparkSession, data_dir: str, cutoff: Day = CUTOFF
) -> DataFrame:
    """Count each business's check-ins after the cutoff, in total and per weekday."""
    return features.checkin_features(read_table(spark, data_dir, "checkin"), cutoff)


def tip_features(spark: SparkSession, data_dir: str, cutoff: Day = CUTOFF) -> DataFrame:
    """Count each business's tips after the cutoff and sum their compliments."""
    return features.tip_features(read_table(spark, data_dir, "tip"), cutoff)


def review_features(
    spark: SparkSession, data_dir: str, cutoff: Day = CUTOFF
) -> DataFrame:
    """Aggregate each business's reviews after the cutoff, adjusting stars for reviewer bias."""
    return features.review_features(read_table(spark, data_dir, "review"), cutoff)


def reviewer_features(
    spark: SparkSession, data_dir: str, cutoff: Day = CUTOFF
) -> DataFrame:
    """Average the reviewer profile metrics over each business's recent reviews."""
    return features.build_reviewer_features(
        read_table(spark, data_dir, "review"),
        read_table(spark, data_dir, "reviewer"),
        cutoff,
    )


def yearly_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build activity features per business and year, for backtesting without data leakage."""
    activity_tables = (
        read_table(spark, data_dir, table) for table in ("checkin", "tip", "review")
    )
    return features.build_yearly_activity_features(*activity_tables)


def delivery_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one 0/1 delivery label per reported business; conflicting reports resolve to 1."""
    return labels.delivery_labels(read_table(spark, data_dir, "lockdown"))


def checkins_in_period(
    spark: SparkSession, data_dir: str, after: Day = CUTOFF, until: Day = "2019-12-31"
) -> DataFrame:
    """Return check-ins in the date range (`after`, `until`], with timestamps and weekdays."""
    checkin = read_table(spark, data_dir, "checkin")
    return filter_period(
        checkin, "date", after, until, time_column="checkin_time"
    ).select(
        KEY,
        "checkin_time",
        col("checkin_time").cast("date").alias("checkin_day"),
        weekday_name("checkin_time").alias("week_day"),
    )


def centered_reviews(
    spark: SparkSession, data_dir: str, cutoff: Day = CUTOFF
) -> DataFrame:
    """Return each recent review with the reviewer's mean rating and its deviation from it."""
    reviews = features.filter_recent_activity(
        read_table(spark, data_dir, "review"), cutoff
    )
    return features.center_stars(reviews.select("review_id", KEY, "user_id", "stars"))


def reviews_with_reviewer(
    spark: SparkSession, data_dir: str, cutoff: Day = CUTOFF
) -> DataFrame:
    """Left join recent reviews to reviewer profiles, keeping reviews with no matching profile."""
    return features.join_reviewer_profiles(
        read_table(spark, data_dir, "review"),
        read_table(spark, data_dir, "reviewer"),
        cutoff,
    )
