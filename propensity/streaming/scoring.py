"""Streaming inference for incoming business records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensity.delivery.scoring_kit import ScoringBundle
from propensity.delivery.tables import KEY
from propensity.sources.store import AppendOnlyTable, WriteTable
from propensity.streaming.live_table import LiveTable


class LivePredictions(LiveTable):
    """An append-only table of predictions, one per record in a stream of businesses.

    Each micro-batch looks up the stored activity features by business key. A stream-static join
    would shuffle the entire feature table for every batch.
    """

    tables = {"predictions": AppendOnlyTable()}

    def __init__(self, spark: SparkSession, folder: str, bundle: ScoringBundle):
        super().__init__(spark, folder)
        self._kit = bundle

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            KEY, "city", "state", "stars", "review_count", "is_open", "categories"
        )

    def merge(self, batch: DataFrame, write: WriteTable) -> None:
        write("predictions", self._kit.score(batch))

    def read(self) -> DataFrame:
        return self.store.read("predictions")
