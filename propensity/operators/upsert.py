"""Upserts into a keyed table, keeping the latest version of each row."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from propensity.operators.cleaning import dedupe_by_key
from propensity.operators.joins import filter_by_keys


def as_initial_rows(
    df: DataFrame, version: Mapping[str, str] | None = None
) -> DataFrame:
    """Prepare rows for the initial load: set ``action`` to ``kept`` and version columns to null.

    `version` maps each version column to its data type.
    """
    null_versions = {
        name: lit(None).cast(data_type) for name, data_type in (version or {}).items()
    }
    return df.withColumns({**null_versions, "action": lit("kept")})


def resolve_upserts(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    version: Collection[str],
    old_value_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the rows to upsert so that `target` holds the latest version of each key.

    Rows are ordered by their `version` columns, with null treated as oldest. A change applies only
    if it is the latest for its key and newer than the existing row, so the upsert is idempotent and
    independent of arrival order. ``action`` is ``inserted`` if the key was not in the initial load,
    otherwise ``updated``.

    For each column in `old_value_columns`, ``old_<column>`` is added with the previous value.
    """
    latest_changes = dedupe_by_key(changes.where(isnotnull(key)), [key], list(version))
    existing_rows = filter_by_keys(target, changes, key, exact=False).select(
        key,
        struct(*version).alias("_stored_version"),
        col("action").alias("_stored_action"),
        *[col(name).alias(f"old_{name}") for name in old_value_columns],
    )
    should_upsert = isnull("_stored_action") | (
        struct(*version) > col("_stored_version")
    )
    action = when(col("_stored_action") != "inserted", "updated").otherwise("inserted")
    upserts = (
        latest_changes.join(existing_rows, key, "left")
        .where(should_upsert)
        .withColumn("action", action)
    )
    return upserts.select(
        *target.columns, *[f"old_{name}" for name in old_value_columns]
    )
