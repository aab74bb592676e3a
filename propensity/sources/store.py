"""Parquet tables that persist between job runs and are committed together atomically.

::

    <folder>/<table>/<commit>/part-*.parquet
    <folder>/_salts/<table>/<commit>/part-*.parquet
    <folder>/_commits/<commit>

A commit writes only new and changed rows to new folders and becomes visible when its empty marker
file is created. Readers ignore folders left by a job that fails before then. Files are never
modified or deleted, so a DataFrame stays pinned to the version it was read at. A store supports
a single writer and any number of concurrent readers.

Most of a table's data is in snapshots: the first commit, and later compactions of several commits.
Snapshots are bucketed, so reads and lookups shuffle only the recent changes. An append-only table's
snapshot includes an index of its hot-key salts, so a lookup need not scan the snapshot for them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import product, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from propensity.operators.cleaning import dedupe_by_key
from propensity.operators.columns import union_all
from propensity.operators.joins import (
    SALT,
    broadcast_if_small,
    find_hot_keys,
    explode_salts,
    filter_by_keys,
    with_salt,
)
from propensity.sources.bucketed import read_bucketed, write_bucketed
from propensity.sources.files import (
    create_marker,
    exists,
    list_names,
    read_text,
    write_text,
)
from propensity.sources.scratch import checkpoint

COMPACT_AFTER = 16

_MARKERS = "_commits"
_SALTS = "_salts"
_SCHEMA = "_schema.json"

WriteTable = Callable[..., DataFrame]


class KeyedTable(NamedTuple):
    """A table whose rows are upserted on the key `columns`."""

    columns: Sequence[str]


class AppendOnlyTable(NamedTuple):
    """A table whose rows are never updated or deleted.

    To enable lookups, set `key` together with a high-cardinality column `spread_by`, which is
    used to salt hot keys across multiple buckets.
    """

    key: str | None = None
    spread_by: str | None = None

    @property
    def columns(self) -> Sequence[str]:
        return (self.key, SALT) if self.key else ()


class _Commit(NamedTuple):
    version: int
    kind: str
    buckets: int
    attempt: str

    @classmethod
    def parse(cls, name: str) -> _Commit:
        version, kind, buckets, attempt = name.split("-")
        return cls(int(version), kind, int(buckets), attempt)

    @property
    def name(self) -> str:
        return f"{self.version:010d}-{self.kind}-{self.buckets}-{self.attempt}"


class Store:
    """A versioned set of `tables` stored under `folder`.

    Every `compact_after` incremental commits are compacted into a snapshot to keep reads cheap.
    The bucket count is fixed to the number of shuffle partitions at the first commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Mapping[str, KeyedTable | AppendOnlyTable],
        compact_after: int | None = COMPACT_AFTER,
    ):
        self.spark = spark
        self.folder = folder
        self._tables = tables
        self._compact_after = compact_after
        self._schemas: dict[str, StructType] = {}

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there are no commits."""
        return max((commit.version for commit in self._commits()), default=-1)

    @property
    def is_empty(self) -> bool:
        """Whether nothing has been committed yet."""
        return self.version < 0

    def read(self, table: str) -> DataFrame:
        """Return the current rows of `table`."""
        snapshots, deltas = self._current(table)
        snapshot_df = self._scan(table, snapshots)
        if not deltas:
            return snapshot_df.drop(SALT)
        if isinstance(self._tables[table], AppendOnlyTable):
            return snapshot_df.union(self._scan(table, deltas)).drop(SALT)
        keys = list(self._tables[table].columns)
        changes = union_all(
            self._scan(table, [commit]).withColumn("_version", lit(commit.version))
            for commit in deltas
        )
        unchanged = snapshot_df.join(changes.select(*keys), keys, "left_anti")
        latest = (
            dedupe_by_key(changes, keys, ["_version"]) if len(deltas) > 1 else changes
        )
        return latest.drop("_version").unionByName(unchanged)

    def lookup(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows of the append-only `table` whose key is in `keys_df`, at any scale."""
        key, (snapshots, deltas) = self._tables[table].key, self._current(table)
        snapshot_df = self._scan(table, snapshots)
        hot_salts = filter_by_keys(
            _distinct_key_salts(self._salts(table, snapshots), key), keys_df, key
        )
        join_keys = checkpoint(
            keys_df.select(key, lit(0).alias(SALT)).union(hot_salts).distinct()
        )
        matches = [
            snapshot_df.join(broadcast_if_small(join_keys), [key, SALT], "left_semi")
        ]
        if deltas:
            matches.append(filter_by_keys(self._scan(table, deltas), keys_df, key))
        return union_all(matches).select(*snapshot_df.columns).drop(SALT)

    @contextmanager
    def commit(self, version: int | None = None) -> Iterator[WriteTable]:
        """Update all tables atomically, publishing only if the block exits without an error.

        Yields a function ``write(table, df)`` that must be called once per table. It returns the
        rows read back from storage, so downstream tables can use them without recomputation.
        For an append-only table, an optional third argument takes a materialised result of
        `find_hot_keys` for those rows.
        """
        previous_version = self.version
        kind = "snapshot" if previous_version < 0 else "changes"
        commit = self._new_commit(
            previous_version + 1 if version is None else version, kind
        )
        if commit.version <= previous_version:
            raise ValueError(f"{self.folder} is already at version {previous_version}.")
        written = set()

        def write(
            table: str, df: DataFrame, hot_keys: DataFrame | None = None
        ) -> DataFrame:
            self._write(table, df, commit, hot_keys)
            written.add(table)
            return self._scan(table, [commit]).drop(SALT)

        yield write
        if written != set(self._tables):
            raise ValueError(
                f"A commit must write {sorted(self._tables)}, not {sorted(written)}."
            )
        if self.version != previous_version:
            raise RuntimeError(
                f"Another job has committed to {self.folder} in the meantime."
            )
        self._publish(commit)
        if self._compact_after and len(self._uncompacted()) >= self._compact_after:
            self.compact()

    def compact(self) -> None:
        """Compact the commits since the last snapshot into a new snapshot.

        Keyed tables are rewritten in full. For append-only tables, the new snapshot contains only
        the new rows and earlier snapshots are left in place.
        """
        if deltas := self._uncompacted():
            snapshot = self._new_commit(self.version, "snapshot")
            for table, layout in self._tables.items():
                df = (
                    self._scan(table, deltas)
                    if isinstance(layout, AppendOnlyTable)
                    else self.read(table)
                )
                self._write(table, df.drop(SALT), snapshot)
            self._publish(snapshot)

    def superseded_paths(self) -> list[str]:
        """List the folders and markers superseded by snapshots, for a retention job to expire."""
        commits = self._commits()
        deltas = self._uncompacted()
        compacted = [
            commit
            for commit in commits
            if commit.kind == "changes" and commit not in deltas
        ]
        old_snapshots = [commit for commit in commits if commit.kind == "snapshot"][:-1]
        keyed = [
            table
            for table, layout in self._tables.items()
            if isinstance(layout, KeyedTable)
        ]
        superseded = [
            *product([*self._tables, _MARKERS], compacted),
            *product(keyed, old_snapshots),
        ]
        return [self._path(subfolder, commit) for subfolder, commit in superseded]

    def _commits(self) -> list[_Commit]:
        """List commits oldest first, with each snapshot after the changes it compacts."""
        return sorted(
            map(_Commit.parse, list_names(self.spark, f"{self.folder}/{_MARKERS}"))
        )

    def _uncompacted(self) -> list[_Commit]:
        return _commits_since_snapshot(self._commits())

    def _current(self, table: str) -> tuple[list[_Commit], list[_Commit]]:
        """Return the snapshots and subsequent incremental commits that make up `table`."""
        commits = self._commits()
        if not commits:
            raise LookupError(f"Nothing has been committed to {self.folder}.")
        snapshots = [commit for commit in commits if commit.kind == "snapshot"]
        is_append_only = isinstance(self._tables[table], AppendOnlyTable)
        return snapshots if is_append_only else snapshots[-1:], _commits_since_snapshot(
            commits
        )

    def _new_commit(self, version: int, kind: str) -> _Commit:
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = next(
            (commit.buckets for commit in self._commits()), shuffle_partitions
        )
        return _Commit(version, kind, num_buckets, uuid.uuid4().hex)

    def _publish(self, commit: _Commit) -> None:
        create_marker(self.spark, self._path(_MARKERS, commit))

    def _path(self, table: str, commit: _Commit) -> str:
        return f"{self.folder}/{table}/{commit.name}"

    def _salts_path(self, table: str, snapshot: _Commit) -> str:
        return self._path(f"{_SALTS}/{table}", snapshot)

    def _salts(self, table: str, snapshots: Sequence[_Commit]) -> DataFrame:
        """Read the salt indexes of `snapshots`, or scan their rows if any index is missing."""
        paths = [self._salts_path(table, snapshot) for snapshot in snapshots]
        if not all(exists(self.spark, path) for path in paths):
            return self._scan(table, snapshots)
        fields = [self._schema(table)[name] for name in self._tables[table].columns]
        return self.spark.read.schema(StructType(fields)).parquet(*paths)

    def _write(
        self,
        table: str,
        df: DataFrame,
        commit: _Commit,
        hot_keys: DataFrame | None = None,
    ) -> None:
        layout = self._tables[table]
        path = self._path(table, commit)
        if commit.kind == "snapshot" and layout.columns:
            if isinstance(layout, AppendOnlyTable):
                if hot_keys is None:
                    hot_keys = checkpoint(find_hot_keys(df, [layout.key]))
                explode_salts(hot_keys, [layout.key]).write.parquet(
                    self._salts_path(table, commit)
                )
                df = with_salt(df, [layout.key], layout.spread_by, hot_keys)
            write_bucketed(df, path, layout.columns, commit.buckets)
        else:
            df.write.parquet(path)
        if commit.kind == "snapshot":
            # Store the schema separately: an empty snapshot has no bucket file to infer it from.
            write_text(self.spark, f"{path}/{_SCHEMA}", df.schema.json())
            self._schemas[table] = df.schema

    def _schema(self, table: str) -> StructType:
        if table not in self._schemas:
            snapshots, _ = self._current(table)
            schema_json = read_text(
                self.spark, f"{self._path(table, snapshots[-1])}/{_SCHEMA}"
            )
            self._schemas[table] = StructType.fromJson(json.loads(schema_json))
        return self._schemas[table]

    def _scan(self, table: str, commits: Sequence[_Commit]) -> DataFrame:
        """Read the rows of `commits`, which must be all snapshots or all incremental commits."""
        schema = self._schema(table)
        columns = self._tables[table].columns
        path_glob = (
            f"{self.folder}/{table}/{{{','.join(commit.name for commit in commits)}}}"
        )
        if commits[0].kind == "snapshot" and columns:
            return read_bucketed(
                self.spark, path_glob, schema, columns, commits[0].buckets
            )
        return self.spark.read.schema(schema).parquet(path_glob)


def _commits_since_snapshot(commits: Sequence[_Commit]) -> list[_Commit]:
    return list(takewhile(lambda commit: commit.kind == "changes", reversed(commits)))[
        ::-1
    ]


def _distinct_key_salts(salted_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct (hot key, salt) pairs; each task shuffles only one row per pair."""
    return salted_df.where(col(SALT) > 0).select(key, SALT).distinct()
