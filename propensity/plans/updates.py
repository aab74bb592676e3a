"""Incremental jobs that upsert incoming data into stored tables.

Each job creates its table in `state_dir` on the first run. Later runs with the same directory
apply only new changes, and an interrupted run leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensity.delivery import feed
from propensity.delivery.features import CUTOFF
from propensity.delivery.stored_basetable import StoredBasetable
from propensity.delivery.tables import KEY, Sources, read_table
from propensity.operators.cleaning import Day
from propensity.sources.scratch import scratch_folder
from propensity.sources.upsert_table import UpsertTable


def upsert_businesses(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Upsert the latest record per business from the incoming files and return the table."""
    state_dir = state_dir or scratch_folder(spark, "businesses")
    table = UpsertTable(spark, state_dir, KEY, feed.FILE_ORDER)
    table.create_if_missing(read_table(spark, data_dir, "business"))
    table.merge(
        feed.extract_business_changes(read_table(spark, data_dir, "business_file"))
    )
    return table.read()


def upsert_reviews(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Upsert new, edited and redelivered reviews from the feed and return the table."""
    state_dir = state_dir or scratch_folder(spark, "reviews")
    table = UpsertTable(spark, state_dir, "review_id", feed.LINE_ORDER)
    table.create_if_missing(read_table(spark, data_dir, "review"))
    table.merge(
        feed.parse_source_records(read_table(spark, data_dir, "feed_line"), "review")
    )
    return table.read()


def refresh_basetable(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    cutoff: Day = CUTOFF,
) -> DataFrame:
    """Apply the feed's activity, review edits and reports to the stored basetable and return it."""
    table = StoredBasetable(
        spark, state_dir or scratch_folder(spark, "basetable"), cutoff
    )
    table.create_if_missing(Sources.read(spark, data_dir))
    table.apply(read_table(spark, data_dir, "feed_line"))
    return table.read()
