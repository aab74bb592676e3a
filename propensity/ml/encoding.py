"""Encode columns as feature vectors with named slots, for categoricals of any cardinality."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    map_from_arrays,
    map_keys,
    shiftright,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from propensity.functions.names import as_column, quoted
from propensity.functions.vectors import sparse_vector, unpack_sparse_vector
from propensity.operators.joins import (
    enrich_with_dimension,
    salted_join,
    collect_if_small,
)
from propensity.operators.profiling import index_levels, level_counts
from propensity.sources.frames import local_frame
from propensity.sources.scratch import checkpoint

_LEVELS_SCHEMA = "variable string, level string, level_index int"


def vector_column_name(column: str) -> str:
    """Return the one-hot vector name for a column, e.g. ``city_vector`` for ``city``."""
    return (
        re.sub(r"\W", lambda match: f"_{ord(match[0]):x}_", column, flags=re.ASCII)
        + "_vector"
    )


def to_numeric_feature(column: str) -> Column:
    """Cast a numeric column to double, replacing null, NaN and infinite values with 0."""
    value = f"double({quoted(column)})"
    return expr(f"if(abs({value}) < double('Infinity'), {value}, 0d)")


@dataclass(frozen=True)
class Encoder:
    """A fitted feature encoder: `numeric` columns first, then each categorical column's levels.

    `sizes` maps each categorical column to its number of encoded levels. The `levels` lookup table
    holds the ``level_index`` of each ``variable`` and ``level``. It is broadcast if it was measured
    to be `small`; otherwise a salted join is used. Null levels and levels without a slot (vector
    position) are encoded as all zeros, so they never cause an error or a dropped row.

    If `paired` is set, two levels share each slot, encoded as -1 and 1. Each of the slot's two
    thresholds separates one level from all other rows, so trees get the same splits as with one-hot
    encoding from half as many slots. A column's most frequent level gets its own slot, which keeps
    0 common in every shared slot.
    """

    numeric: Sequence[str]
    sizes: Mapping[str, int]
    levels: DataFrame
    small: bool
    paired: bool = False

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str],
        drop_last: bool = False,
    ) -> Encoder:
        """Assign a slot to each level in `df`, by descending frequency and then by code point.

        With `drop_last`, each column's last level gets no slot and serves as the reference level.
        """
        levels, cardinalities, is_small = _build_level_index(df, categorical)
        sizes = {
            column: max(cardinalities.get(column, 0) - drop_last, 0)
            for column in categorical
        }
        encoded_levels = levels.where(col("level_index") < _lookup_by_variable(sizes))
        return cls(tuple(numeric), sizes, encoded_levels, is_small)

    def save(self, path: str) -> None:
        """Save the encoder to a new directory for reuse on new data."""
        layout = json.dumps(
            {name: value for name, value in vars(self).items() if name != "levels"}
        )
        self.levels.write.parquet(f"{path}/levels")
        spark = self.levels.sparkSession
        local_frame(spark, [(layout,)], "value string").write.text(f"{path}/layout")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Encoder:
        """Load an encoder written by `save`."""
        layout = json.loads(spark.read.text(f"{path}/layout").first().value)
        return cls(
            levels=spark.read.schema(_LEVELS_SCHEMA).parquet(f"{path}/levels"), **layout
        )

    @property
    def size(self) -> int:
        """The number of slots."""
        return len(self.numeric) + sum(self._widths())

    def slots(self) -> DataFrame:
        """Map each ``slot`` to its ``feature``: a numeric column name or ``<column>=<level>``."""
        spark = self.levels.sparkSession
        numeric_df = local_frame(
            spark, enumerate(self.numeric), "slot int, feature string"
        )
        slot, _ = self._place(col("level_index"), _lookup_by_variable(self._offsets()))
        return numeric_df.union(
            self.levels.select(slot, concat_ws("=", "variable", "level"))
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``features``, a sparse vector of all slots.

        If there are no slots, the vector holds a single 0 because classifiers reject empty vectors.
        """
        indexed_df, indexes = self._with_indexes(df)
        entries = [
            _sparse_entry(slot, to_numeric_feature(column))
            for slot, column in enumerate(self.numeric)
        ]
        for name, offset in self._offsets().items():
            entries.append(_sparse_entry(*self._place(indexes[name], offset)))
        features = sparse_vector(
            max(self.size, 1), array(*entries or [_sparse_entry(0, 0.0)])
        )
        # Recording the vector size in the metadata saves a Spark job in each fit.
        metadata = {"ml_attr": {"num_attrs": max(self.size, 1)}}
        passthrough_cols = map(quoted, df.drop("features").columns)
        return indexed_df.select(
            *passthrough_cols, features.alias("features", metadata=metadata)
        )

    def one_hot(self, df: DataFrame) -> DataFrame:
        """Add a sparse one-hot vector per categorical column, named by `vector_column_name`."""
        indexed_df, indexes = self._with_indexes(df)
        vectors = [
            sparse_vector(size, array(_sparse_entry(indexes[column], 1.0))).alias(
                vector_column_name(column)
            )
            for column, size in self.sizes.items()
        ]
        return indexed_df.select(*map(quoted, df.columns), *vectors)

    def explode_slots(
        self, encoded_df: DataFrame, key: str, *keep_cols: str
    ) -> DataFrame:
        """Return a row (``slot``, ``feature``, ``value``) per numeric or active one-hot slot."""
        numeric_slots = lit(list(range(len(self.numeric)))).cast("array<int>")
        unpacked = unpack_sparse_vector("features")
        slots_df = encoded_df.select(
            key,
            *keep_cols,
            map_from_arrays(unpacked["slots"], unpacked["slot_values"]).alias(
                "_values"
            ),
        ).withColumn("slot", explode(array_union(numeric_slots, map_keys("_values"))))
        values_df = slots_df.withColumn(
            "value", zeroifnull(try_element_at("_values", "slot"))
        )
        enriched_df = enrich_with_dimension(
            values_df.drop("_values"), self.slots(), ["slot"], spread_by=key
        )
        return enriched_df.select(key, *keep_cols, "slot", "feature", "value")

    def _widths(self) -> list[int]:
        return [
            size // 2 + 1 if self.paired and size else size
            for size in self.sizes.values()
        ]

    def _offsets(self) -> dict[str, int]:
        return dict(
            zip(self.sizes, accumulate(self._widths(), initial=len(self.numeric)))
        )

    def _place(
        self, index: Column, offset: Column | int
    ) -> tuple[Column, Column | float]:
        """Return a level's slot and encoded value, for a column whose slots start at `offset`."""
        if self.paired:
            return shiftright(index + 1, 1) + offset, 1.0 - 2 * (index % 2)
        return index + offset, 1.0

    def _with_indexes(self, df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        """Return `df` with helper columns added, and each categorical's level index column."""
        index_cols = {column: f"_index_{i}" for i, column in enumerate(self.sizes)}
        if not self.small:
            hashable_cols = [
                quoted(name) for name, dtype in df.dtypes if "map<" not in dtype
            ]
            df = df.withColumn("_spread", F.hash(*hashable_cols))
        for column, index_col in index_cols.items():
            levels_df = self.levels.where(col("variable") == column)
            lookup_df = levels_df.select(
                col("level").alias("_level"), col("level_index").alias(index_col)
            )
            df = df.withColumn("_level", as_column(column))
            if self.small:
                df = df.join(broadcast(lookup_df), "_level", "left")
            else:
                df = salted_join(df, lookup_df, ["_level"], spread_by="_spread")
        return df, {column: col(index_col) for column, index_col in index_cols.items()}


def _sparse_entry(slot: Column | int, value: Column | float) -> Column:
    return struct(lit(slot).alias("slot"), lit(value).alias("value"))


def _lookup_by_variable(mapping: Mapping[str, int]) -> Column:
    """Look up each row's ``variable`` in `mapping`, defaulting to 0."""
    cases = [when(col("variable") == name, value) for name, value in mapping.items()]
    return coalesce(*cases, lit(0))


def _build_level_index(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, int], bool]:
    """Return the materialized level index, each column's cardinality, and whether to broadcast.

    Levels that are few enough to broadcast are collected anyway, so they are indexed on the driver
    in the same order as `index_levels`. This avoids a distributed sort.
    """
    counts = collect_if_small(level_counts(df, columns)) if columns else []
    if counts is None:
        levels = checkpoint(index_levels(df, columns).drop("count"))
        return levels, dict(levels.groupBy("variable").count().collect()), False
    cardinalities, rows = Counter(), []
    for variable, level, _ in sorted(
        counts, key=lambda row: (-row["count"], row["level"])
    ):
        rows.append((variable, level, cardinalities[variable]))
        cardinalities[variable] += 1
    return local_frame(df.sparkSession, rows, _LEVELS_SCHEMA), cardinalities, True
