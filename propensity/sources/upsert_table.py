"""A persistent table that keeps the latest version of each row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from propensity.operators.upsert import as_initial_rows, resolve_upserts
from propensity.sources.scratch import checkpoint
from propensity.sources.store import KeyedTable, Store


class UpsertTable:
    """A table that upserts rows on `key` and resolves conflicts by `version`.

    `version` maps the ordering columns, most significant first, to their types. They are stored
    with each row, so duplicate or stale changes have no effect. A merge is atomic and writes only
    the changes that take effect.
    """

    def __init__(
        self, spark: SparkSession, folder: str, key: str, version: Mapping[str, str]
    ):
        self.store = Store(spark, folder, {"rows": KeyedTable([key])})
        self._key = key
        self._version = version

    def create_if_missing(self, initial_df: DataFrame) -> None:
        """Initialise a new table from `initial_df`. Any later change supersedes these rows."""
        if self.store.is_empty:
            with self.store.commit() as write:
                write("rows", as_initial_rows(initial_df, self._version))

    def merge(self, changes: DataFrame) -> None:
        """Upsert `changes`, given as full rows with version columns. Null keys are skipped."""
        changes = checkpoint(changes)
        current = self.store.read("rows")
        with self.store.commit() as write:
            write("rows", resolve_upserts(current, changes, self._key, self._version))

    def read(self) -> DataFrame:
        """Return the current rows with their ``action``: ``kept``, ``updated`` or ``inserted``."""
        return self.store.read("rows").drop(*self._version)
