"""Exactly-once delivery of micro-batches into a `Store`."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from propensity.sources.frames import local_frame
from propensity.sources.store import (
    COMPACT_AFTER,
    KeyedTable,
    AppendOnlyTable,
    Store,
    WriteTable,
)


class LiveTable(ABC):
    """A table under `folder` that is updated from a stream and readable between micro-batches.

    Batch n is committed as version n + 1, reserving version 0 for the initial load. On restart,
    Spark replays the last batch with the same ID, which is used to detect whether it was already
    committed. The streaming checkpoint lives in the same folder to stay in sync with the table.
    """

    tables: ClassVar[Mapping[str, KeyedTable | AppendOnlyTable]]
    output_mode: ClassVar[str] = "append"
    compact_after: ClassVar[int | None] = COMPACT_AFTER

    def __init__(self, spark: SparkSession, folder: str):
        self.store = Store(spark, folder, self.tables, self.compact_after)

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformation whose output is passed to `merge`."""

    @abstractmethod
    def merge(self, batch: DataFrame, write: WriteTable) -> None:
        """Write the rows inserted or updated by one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""

    def follow(self, stream: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Start a query that processes `stream` every `interval` until it is stopped."""
        return self._start(stream, processingTime=interval)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the table."""
        self._start(stream, availableNow=True).awaitTermination()
        if self.store.is_empty:
            empty_df = local_frame(self.store.spark, [], stream.schema)
            with self.store.commit(version=0) as write:
                self.merge(self.prepare(empty_df), write)
        return self.read()

    def _start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.folder}/_stream")
            .foreachBatch(self._commit_batch)
            .trigger(**trigger)
            .start()
        )

    def _commit_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.version > batch_id:
            # A replayed batch must still be evaluated so that Spark's state store is updated.
            batch.write.format("noop").mode("append").save()
            return
        with self.store.commit(version=batch_id + 1) as write:
            self.merge(batch, write)


class LiveAggregate(LiveTable):
    """A streaming aggregation that writes only the groups updated by each micro-batch."""

    output_mode = "update"

    def merge(self, batch: DataFrame, write: WriteTable) -> None:
        write("groups", batch)

    def read(self) -> DataFrame:
        return self.store.read("groups")
