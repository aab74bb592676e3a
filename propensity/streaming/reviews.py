"""Streaming review features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensity.delivery.features import CUTOFF, REVIEW_MEANS, filter_recent_activity
from propensity.delivery.review_totals import (
    RATING_COLUMNS,
    RATINGS_BY_AUTHOR,
    VOTE_COLUMNS,
    compute_review_total_deltas,
    compute_review_totals,
    with_review_means,
)
from propensity.delivery.tables import KEY
from propensity.operators.cleaning import Day
from propensity.operators.incremental import merge_totals
from propensity.sources.scratch import checkpoint
from propensity.sources.store import KeyedTable, WriteTable
from propensity.streaming.live_table import LiveTable


class LiveReviewFeatures(LiveTable):
    """Review counts and means per business, from a stream of reviews.

    Each batch also updates the mean-centred stars of businesses its authors previously reviewed.
    Rating history is stored in a table rather than Spark's per-key state, where a high-volume
    author's entire history would have to fit in a single task.
    """

    tables = {"features": KeyedTable([KEY]), "ratings": RATINGS_BY_AUTHOR}

    def __init__(self, spark: SparkSession, folder: str, cutoff: Day = CUTOFF):
        super().__init__(spark, f"{folder}/after-{cutoff}")
        self._cutoff = cutoff

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_recent_activity(stream, self._cutoff).select(
            *RATING_COLUMNS, *VOTE_COLUMNS
        )

    def merge(self, batch: DataFrame, write: WriteTable) -> None:
        new_ratings = write("ratings", batch)
        if self.store.is_empty:
            totals = compute_review_totals(new_ratings)
        else:
            author_history = self.store.lookup("ratings", new_ratings)
            deltas = checkpoint(
                compute_review_total_deltas(author_history, new_ratings)
            )
            totals = merge_totals(self.store.read("features"), deltas, KEY)
        write("features", with_review_means(totals))

    def read(self) -> DataFrame:
        return self.store.read("features").select(
            KEY, "review_count_rev", *REVIEW_MEANS
        )
