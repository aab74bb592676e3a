"""JSON schema discovery: load documents without a declared schema so that no field is missed."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    when,
)

from propensity.functions.strict_json import (
    parse_document_fields,
    field_name,
    field_text,
)
from propensity.operators.columns import deduplicate_names
from propensity.operators.profiling import json_field_profile
from propensity.sources.frames import local_frame
from propensity.sources.reports import publish_reports
from propensity.sources.scratch import scratch_table

MAX_FIELDS = 10_000

_SCALAR_TYPES = ("bigint", "double", "boolean")


def discover_fields(
    df: DataFrame,
    text_col: str,
    target: str,
    prefix: str = "",
    max_fields: int = MAX_FIELDS,
) -> DataFrame:
    """Load the JSON documents in `text_col` and return a profile of each top-level ``field``.

    The profile contains ``column_name`` (with `prefix` removed), ``field_type`` (see
    `json_field_profile`), and counts of the objects where the field is ``present`` or ``missing``
    (absent or null). Output is written to the new directory `target`:

    ``objects/``
        One row per object and one typed column per field. Nested values, and fields with integers
        that overflow bigint, are stored as JSON strings.
    ``rejected/``
        The rows of `df` that do not contain a single object or a single array of objects.
    ``reports/name_clashes``
        The fields whose column names collide case-insensitively, with their deduplicated names.

    Raises ValueError if there are more than `max_fields` fields, since each becomes a column.
    """
    spark = df.sparkSession
    parsed = df.select(
        struct("*").alias("file"), parse_document_fields(text_col).alias("objects")
    )
    parsed = scratch_table(
        parsed.withColumn("file", when(isnull("objects"), col("file")))
    )
    parsed.where(isnotnull("file")).select("file.*").write.parquet(f"{target}/rejected")
    objects = parsed.select(explode("objects").alias("fields"))
    profiles = sorted(json_field_profile(objects, col("fields")).take(max_fields + 1))
    if len(profiles) > max_fields:
        raise ValueError(
            f"The documents have over max_fields={max_fields} different fields."
        )

    names = [row.field.removeprefix(prefix) for row in profiles]
    unique_names = deduplicate_names(name or "_" for name in names)
    name_counts = Counter(map(str.lower, names))
    collisions = [
        (row.field, name, unique_name)
        for row, name, unique_name in zip(profiles, names, unique_names)
        if name_counts[name.lower()] > 1 or name != unique_name
    ]
    report = local_frame(
        spark, collisions, "field string, column_name string, stored_as string"
    )
    publish_reports(spark, {"name_clashes": report}, f"{target}/reports")

    entries = transform(
        "fields", lambda field: struct(field_name(field), field_text(field))
    )
    raw_values = objects.select(map_from_entries(entries).alias("texts"))
    cast_checks = [
        F.count(_cast_field(field, dtype)) == count for field, dtype, count in profiles
    ]
    total, *lossless_flags = raw_values.agg(F.count("*"), *cast_checks).first()
    columns = [
        _cast_field(row.field, row.field_type if is_lossless else "string").alias(name)
        for row, name, is_lossless in zip(profiles, unique_names, lossless_flags)
    ]
    if columns:
        raw_values.select(*columns).write.parquet(f"{target}/objects")
    rows = [
        (field, name, dtype, n, total - n)
        for (field, dtype, n), name in zip(profiles, names)
    ]
    schema = "field string, column_name string, field_type string, present long, missing long"
    return local_frame(spark, rows, schema)


def _cast_field(field: str, field_type: str) -> Column:
    value = try_element_at("texts", lit(field))
    return value.try_cast(field_type) if field_type in _SCALAR_TYPES else value
