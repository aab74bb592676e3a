"""Streaming delivery labels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from propensity.delivery.feed import parse_source_records
from propensity.delivery.labels import LABEL, delivery_labels
from propensity.delivery.tables import KEY
from propensity.operators.upsert import as_initial_rows, resolve_upserts
from propensity.sources.scratch import checkpoint
from propensity.sources.store import KeyedTable, WriteTable
from propensity.streaming.live_table import LiveTable


class LiveLabels(LiveTable):
    """One label per business with its ``action``, from a stream of feed records.

    Labels increase monotonically from unknown to 0 to 1, so the label doubles as the version
    column. This makes upserts idempotent and independent of arrival order.
    """

    tables = {"labels": KeyedTable([KEY])}

    def create_if_missing(self, lockdown_df: DataFrame) -> None:
        """Initialise a new table with labels from the reports received so far."""
        if self.store.is_empty:
            with self.store.commit(version=0) as write:
                write("labels", as_initial_rows(delivery_labels(lockdown_df)))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_source_records(stream, "lockdown").select(
            KEY, "delivery_or_takeout"
        )

    def merge(self, batch: DataFrame, write: WriteTable) -> None:
        batch_labels = checkpoint(delivery_labels(batch))
        write(
            "labels", resolve_upserts(self.read(), batch_labels, KEY, version=[LABEL])
        )

    def read(self) -> DataFrame:
        return self.store.read("labels")
