"""Exact data profiling: row counts, completeness, cardinality, frequencies and spatial density."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    percentile,
    sha2,
    size,
    sort_array,
    to_json,
    try_divide,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, DoubleType, FloatType, StringType, StructField

from propensity.functions.names import as_column, quoted
from propensity.functions.numbers import nan_to_null
from propensity.functions.strict_json import field_name, field_type
from propensity.functions.text import list_items, list_length
from propensity.operators.columns import aggregate_each, union_all, union_named
from propensity.operators.ranking import number_rows, top_rows
from propensity.sources.frames import local_frame

_DIGEST_BYTES = 32


def table_counts(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return the ``row_count`` and number of non-null ``distinct_keys`` per ``table_name``."""
    aggs = [count("*").alias("row_count"), count_distinct(key).alias("distinct_keys")]
    return union_named(
        {name: df.agg(*aggs) for name, df in tables.items()}, "table_name"
    )


def _to_canonical_string(field: StructField) -> Column:
    """Convert a column to strings that are equal if and only if the original values are equal."""
    value = as_column(field.name)
    if isinstance(field.dataType, FloatType | DoubleType):
        value = value + 0.0  # Normalise -0.0 to 0.0
    return (
        value.cast("string")
        if isinstance(field.dataType, AtomicType)
        else to_json(value)
    )


def _hash_if_long(text: Column) -> Column:
    """Encode text in at most 32 bytes, hashing long values with SHA-256 to reduce shuffle size."""
    is_short = octet_length(text) < _DIGEST_BYTES
    return when(is_short, text.cast("binary")).otherwise(unhex(sha2(text, 256)))


def column_profile(
    df: DataFrame, columns: Sequence[str] | None = None, count_null: bool = False
) -> DataFrame:
    """Compute ``row_count``, ``null_count`` and exact ``distinct_count`` per column in one scan.

    NaN and empty strings count as values. Null is a distinct value only if `count_null` is true.
    """
    columns = columns or df.columns
    string_df = df.withColumns(
        {
            f.name: _to_canonical_string(f)
            for f in df.schema
            if f.dataType != StringType()
        }
    )
    long_df = string_df.unpivot([], list(map(quoted, columns)), "column_name", "text")
    value = _hash_if_long(col("text")).alias("value")
    value_counts_df = long_df.groupBy("column_name", value).agg(
        count("*").alias("copies")
    )
    zero_counts_df = local_frame(
        df.sparkSession, [(c, 0) for c in columns], "column_name string, copies long"
    )
    null_count = F.sum(when(isnull("value"), col("copies")))
    n_distinct = (
        count("value") + (null_count > 0).cast("int") if count_null else count("value")
    )
    return (
        union_all([value_counts_df, zero_counts_df])
        .groupBy("column_name")
        .agg(
            F.sum("copies").alias("row_count"),
            null_count.alias("null_count"),
            n_distinct.alias("distinct_count"),
        )
    )


def completeness_profile(df: DataFrame, min_completeness: float) -> DataFrame:
    """Count ``present`` and ``missing`` values per column, treating null and NaN as missing.

    ``keep`` is true if the fraction of present values (``share``) is at least `min_completeness`.
    """

    def build_aggs(name: str) -> list[Column]:
        is_float = isinstance(df.schema[name].dataType, FloatType | DoubleType)
        present_count = count(nan_to_null(name) if is_float else quoted(name))
        return [present_count.alias("present"), count("*").alias("rows")]

    completeness = try_divide("present", "rows")
    return aggregate_each(df, df.columns, build_aggs, "column_name").select(
        "column_name",
        "present",
        (col("rows") - col("present")).alias("missing"),
        completeness.alias("share"),
        coalesce(completeness >= min_completeness, lit(False)).alias("keep"),
    )


def distinct_values(df: DataFrame, column: Column | str) -> DataFrame:
    """Return a column's distinct non-null values as strings in ``level``."""
    return (
        df.select(as_column(column).cast("string").alias("level")).dropna().distinct()
    )


def frequent_values(df: DataFrame, column: Column | str, min_count: int) -> DataFrame:
    """Return values that occur at least `min_count` times, including null, with their ``count``."""
    return df.groupBy(as_column(column)).count().where(col("count") >= min_count)


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each non-null ``level`` per string column (``variable``)."""
    long_df = df.unpivot([], list(map(quoted, columns)), "variable", "level")
    return long_df.where(isnotnull("level")).groupBy("variable", "level").count()


def index_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `level_counts` with a 0-based ``level_index`` by descending count, then code point."""
    order_by = [desc("count"), "level"]
    indexed_df = number_rows(
        level_counts(df, columns), order_by, "level_index", ["variable"], start=0
    )
    return indexed_df.withColumn("level_index", col("level_index").cast("int"))


def list_length_stats(df: DataFrame, column: str, separator: str = ",") -> DataFrame:
    """Return one row with the count of non-null ``lists``, ``max_length`` and ``median_length``.

    List lengths have low cardinality, so the exact median is computed from a histogram.
    """
    lengths_df = df.select(list_length(column, separator).alias("length"))
    histogram_df = lengths_df.groupBy("length").agg(count("length").alias("lists"))
    return histogram_df.agg(
        zeroifnull(F.sum("lists")).alias("lists"),
        F.max("length").alias("max_length"),
        percentile("length", 0.5, col("lists")).alias("median_length"),
    )


def top_list_items(
    df: DataFrame, column: str, k: int, separator: str = ","
) -> DataFrame:
    """Return ``rank``, ``item`` and ``count`` for the `k` most frequent items in a list column."""
    items_df = df.select(explode(list_items(column, separator)).alias("item"))
    return top_rows(items_df.groupBy("item").count(), k, [desc("count"), "item"])


def json_field_profile(
    df: DataFrame, fields: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return the inferred ``field_type`` and non-null ``value_count`` of each JSON ``field``.

    `fields` is an array column from `parse_object_fields`. All rows are scanned because a single
    row can change the inferred type. A mix of integers and floats widens to ``double``; other
    mixed types and all-null fields fall back to ``string``.
    """
    entry = col("entry")
    typed_df = df.select(*by, explode(fields).alias("entry")).select(
        *by, field_name(entry).alias("field"), field_type(entry).alias("field_type")
    )
    type_counts_df = typed_df.groupBy(*by, "field", "field_type").agg(
        count("field_type").alias("uses")
    )
    types = sort_array(collect_set("field_type"))
    merged_type = (
        when(size(types) == 1, get(types, 0))
        .when(types == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return type_counts_df.groupBy(*by, "field").agg(
        merged_type.alias("field_type"), F.sum("uses").alias("value_count")
    )


class BoundingBox(NamedTuple):
    """A geographic bounding box in degrees, with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float


def geo_density(
    df: DataFrame, latitude: str, longitude: str, bbox: BoundingBox, cell_degrees: float
) -> DataFrame:
    """Count rows per non-empty grid cell (``lat_cell``, ``lon_cell``) within `bbox`.

    Multiply a cell index by `cell_degrees` to get the cell's southern or western edge.
    """
    lat = as_column(latitude)
    lon = as_column(longitude)
    in_bounds_df = df.where(
        lat.between(bbox.south, bbox.north) & lon.between(bbox.west, bbox.east)
    )
    return in_bounds_df.groupBy(
        floor(lat / cell_degrees).cast("int").alias("lat_cell"),
        floor(lon / cell_degrees).cast("int").alias("lon_cell"),
    ).count()
