"""Streaming jobs that process all available files and return their persisted output table.

Rerunning a job with the same `state_dir`, after an interruption or on a schedule, resumes where it
left off. To run continuously, call ``follow`` on the corresponding class in `propensity.streaming`.

By default, all pending files form one micro-batch, which is the cheapest way to process a backlog.
Set `files_per_batch` to commit progress more often and reduce reprocessing after an interruption.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensity.delivery.features import CUTOFF
from propensity.delivery.scoring_kit import ScoringBundle
from propensity.delivery.tables import Sources, read_table, stream_table
from propensity.operators.cleaning import Day
from propensity.sources.scratch import scratch_folder
from propensity.streaming.checkins import LiveCheckinFeatures
from propensity.streaming.feed_monitor import LiveDailyActivity
from propensity.streaming.labels import LiveLabels
from propensity.streaming.reviews import LiveReviewFeatures
from propensity.streaming.scoring import LivePredictions


def stream_checkin_features(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
    cutoff: Day = CUTOFF,
) -> DataFrame:
    """Incrementally update each business's total and weekday check-in counts."""
    table = LiveCheckinFeatures(
        spark, state_dir or scratch_folder(spark, "checkins"), cutoff
    )
    return table.catch_up(stream_table(spark, data_dir, "checkin", files_per_batch))


def stream_review_features(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
    cutoff: Day = CUTOFF,
) -> DataFrame:
    """Update each business's review features as reviews arrive and reviewer averages change."""
    table = LiveReviewFeatures(
        spark, state_dir or scratch_folder(spark, "reviews"), cutoff
    )
    return table.catch_up(stream_table(spark, data_dir, "review", files_per_batch))


def stream_label_upsert(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert one label per business as raw lockdown reports arrive in the feed."""
    table = LiveLabels(spark, state_dir or scratch_folder(spark, "labels"))
    table.create_if_missing(read_table(spark, data_dir, "lockdown"))
    return table.catch_up(stream_table(spark, data_dir, "feed_line", files_per_batch))


def stream_daily_activity(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count feed check-ins, tips and reviews per event day, and those arriving over a day late."""
    table = LiveDailyActivity(
        spark, state_dir or scratch_folder(spark, "daily-activity")
    )
    return table.catch_up(stream_table(spark, data_dir, "feed_line", files_per_batch))


def stream_business_scoring(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
    cutoff: Day = CUTOFF,
) -> DataFrame:
    """Score incoming businesses using a saved model and precomputed activity features.

    The first run fits the logistic model and saves it with the features. Neither is refreshed.
    """
    state_dir = state_dir or scratch_folder(spark, "scoring")
    bundle = ScoringBundle.load_or_build(
        f"{state_dir}/kit", Sources.read(spark, data_dir), cutoff
    )
    table = LivePredictions(spark, f"{state_dir}/output", bundle)
    return table.catch_up(stream_table(spark, data_dir, "business", files_per_batch))
