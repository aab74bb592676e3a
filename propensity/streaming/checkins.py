"""Streaming check-in features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensity.delivery.features import CUTOFF, checkin_features
from propensity.delivery.tables import KEY
from propensity.operators.cleaning import Day
from propensity.sources.store import KeyedTable
from propensity.streaming.live_table import LiveAggregate


class LiveCheckinFeatures(LiveAggregate):
    """Total and weekday counts per business, from a stream of check-ins.

    State is bounded to eight counters per business, regardless of check-in volume.
    """

    tables = {"groups": KeyedTable([KEY])}

    def __init__(self, spark: SparkSession, folder: str, cutoff: Day = CUTOFF):
        super().__init__(spark, f"{folder}/after-{cutoff}")
        self._cutoff = cutoff

    def prepare(self, stream: DataFrame) -> DataFrame:
        return checkin_features(stream, self._cutoff)
