"""Build features from business attributes and aggregated activity.

Activity is *recent* if it has a valid timestamp on a day after the cutoff. Rows are not
deduplicated. Aggregates have one row per business id with recent activity, including ids missing
from the business table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    try_sum,
    year,
    zeroifnull,
)

from propensity.delivery.categories import BUCKET_FLAGS, with_bucket
from propensity.delivery.tables import KEY
from propensity.functions.dates import WEEKDAYS
from propensity.functions.levels import indicator
from propensity.operators.cleaning import Day, filter_period
from propensity.operators.columns import select_columns, union_named
from propensity.operators.joins import enrich_with_dimension
from propensity.operators.rollups import (
    activity_totals,
    center_by_group,
    weekday_counts,
)

CUTOFF = "2018-12-31"

CHECKIN_COUNTS = ("count_checkin", *(f"checkin_{day.lower()}" for day in WEEKDAYS))

# Maps each review mean feature to its source column in the centered reviews.
REVIEW_MEANS = {
    "star_mean": "stars",
    "star_centered_mean": "star_centered",
    "review_useful_mean": "useful",
    "review_funny_mean": "funny",
    "review_cool_mean": "cool",
}

_REVIEWER_PROFILE_COLUMNS = (
    "review_count",
    "useful",
    "funny",
    "cool",
    "fans",
    "average_stars",
)
REVIEWER_MEANS = {
    f"user_{column}_mean": f"user_{column}" for column in _REVIEWER_PROFILE_COLUMNS
}


def filter_recent_activity(activity: DataFrame, cutoff: Day = CUTOFF) -> DataFrame:
    """Filter an activity log to rows after `cutoff` and add the parsed ``event_time``."""
    return filter_period(activity, "date", after=cutoff)


def _drop_null_business_ids(activity: DataFrame) -> DataFrame:
    return activity.where(isnotnull(KEY))


def fill_missing_city(business: DataFrame) -> DataFrame:
    """Fill null cities with ``unknown`` so they form a separate category."""
    return business.fillna({"city": "unknown"})


def business_features(business: DataFrame, rules: DataFrame) -> DataFrame:
    """Select business attribute features and one-hot encode the category bucket."""
    return with_bucket(fill_missing_city(business), rules).select(
        KEY,
        "city",
        "state",
        "stars",
        col("review_count").alias("review_count_bus"),
        "is_open",
        *[
            indicator("bucket", bucket).alias(flag)
            for bucket, flag in BUCKET_FLAGS.items()
        ],
    )


def checkin_features(checkin: DataFrame, cutoff: Day = CUTOFF) -> DataFrame:
    """Count recent check-ins per business, in total and by weekday. Supports streaming input."""
    recent_checkins = filter_recent_activity(_drop_null_business_ids(checkin), cutoff)
    return weekday_counts(
        recent_checkins, KEY, "event_time", total="count_checkin", prefix="checkin_"
    )


def tip_features(tip: DataFrame, cutoff: Day = CUTOFF) -> DataFrame:
    """Count recent tips and sum their compliments per business."""
    return activity_totals(
        filter_recent_activity(_drop_null_business_ids(tip), cutoff),
        [KEY],
        counts={"tip_count": "*"},
        sums={"tip_compliments_total": "compliment_count"},
    )


def center_stars(
    reviews: DataFrame, within: Sequence[str] = (), hot: DataFrame | None = None
) -> DataFrame:
    """Add ``user_star_mean`` and ``star_centered`` to correct for each author's rating bias.

    `within` lists additional grouping columns for the per-author mean. See
    `attach_group_mean` for `hot`.
    """
    group_columns = ["user_id", *within]
    return center_by_group(
        reviews,
        group_columns,
        "stars",
        "user_star_mean",
        "star_centered",
        spread_by="review_id",
        hot=hot,
    )


def review_features(review: DataFrame, cutoff: Day = CUTOFF) -> DataFrame:
    """Count recent reviews and average their stars, centered stars and votes per business.

    Reviews with a null business id still contribute to their author's mean.
    """
    reviews = _drop_null_business_ids(
        center_stars(filter_recent_activity(review, cutoff))
    )
    return activity_totals(
        reviews, [KEY], counts={"review_count_rev": "*"}, means=REVIEW_MEANS
    )


def join_reviewer_profiles(
    review: DataFrame, reviewer: DataFrame, cutoff: Day = CUTOFF
) -> DataFrame:
    """Join recent reviews to author profiles. Profile columns are null unless ``known_author``."""
    column_mapping = {"user_id": "user_id"} | {
        column: f"user_{column}" for column in _REVIEWER_PROFILE_COLUMNS
    }
    profiles = select_columns(reviewer, column_mapping).select(
        lit(True).alias("known_author"), "*"
    )
    reviews = filter_recent_activity(review, cutoff).select(
        "review_id", KEY, "user_id", "stars"
    )
    enriched_df = enrich_with_dimension(
        reviews, profiles, ["user_id"], spread_by="review_id"
    )
    profile_columns = [column for column in profiles.columns if column != "user_id"]
    return enriched_df.fillna({"known_author": False}).select(
        *reviews.columns, *profile_columns
    )


def build_reviewer_features(
    review: DataFrame, reviewer: DataFrame, cutoff: Day = CUTOFF
) -> DataFrame:
    """Average author profile metrics per business, weighting each recent review equally."""
    reviews = join_reviewer_profiles(_drop_null_business_ids(review), reviewer, cutoff)
    return reviews.groupBy(KEY).agg(
        count("*").alias("reviews"),
        count_if("known_author").alias("matched_reviews"),
        *[
            avg(source_column).alias(mean_column)
            for mean_column, source_column in REVIEWER_MEANS.items()
        ],
    )


def build_yearly_activity_features(
    checkin: DataFrame, tip: DataFrame, review: DataFrame
) -> DataFrame:
    """Build activity features per business and calendar year, using only that year's rows."""

    def with_activity_year(activity: DataFrame) -> DataFrame:
        return filter_period(activity, "date").withColumn(
            "activity_year", year("event_time")
        )

    group_columns = [KEY, "activity_year"]
    centered_reviews = center_stars(
        with_activity_year(review), within=["activity_year"]
    )
    # Union the three logs to aggregate once and avoid joins.
    events = union_named(
        {
            "checkin": with_activity_year(checkin).select(*group_columns),
            "tip": with_activity_year(tip).select(*group_columns, "compliment_count"),
            "review": centered_reviews.select(*group_columns, "stars", "star_centered"),
        },
        "source",
    )
    source = col("source")
    return (
        _drop_null_business_ids(events)
        .groupBy(*group_columns)
        .agg(
            count_if(source == "checkin").alias("count_checkin"),
            count_if(source == "tip").alias("tip_count"),
            try_sum(zeroifnull("compliment_count")).alias("tip_compliments_total"),
            count_if(source == "review").alias("review_count_rev"),
            avg("stars").alias("star_mean"),
            avg("star_centered").alias("star_centered_mean"),
        )
    )
