"""Column renaming, casting and reshaping utilities."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, lit, struct

from propensity.functions.levels import indicator
from propensity.functions.names import as_column

MAX_INDICATOR_COLUMNS = 2_000


def strip_column_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Strip `prefix` from column names, raising ValueError if the results are not unique."""
    names = [name.removeprefix(prefix) for name in df.columns]
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise ValueError(
            f"Without {prefix!r}, these column names are not unique: {duplicates}"
        )
    return df.toDF(*names)


def select_columns(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using a mapping of old names to new names."""
    return df.select(*[as_column(old).alias(new) for old, new in aliases.items()])


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. Values that cannot be cast become null."""
    return df.withColumns(
        {name: as_column(name).try_cast(dtype) for name, dtype in types.items()}
    )


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column, ensuring an expensive expression is evaluated only once per row.

    Predicate pushdown inlines a regular column's expression into every filter that references it.
    Wrapping the expression in a single-row generator acts as an optimisation barrier.
    """
    return df.withColumn(name, explode(array(expr)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_named(dfs: Mapping[object, DataFrame], name_column: str) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        df.select(lit(name).alias(name_column), "*") for name, df in dfs.items()
    )


def aggregate_each(
    df: DataFrame,
    columns: Sequence[str],
    agg_fn: Callable[[str], Sequence[Column]],
    name_column: str,
    by: Sequence[str | Column] = (),
) -> DataFrame:
    """Aggregate each of `columns` with `agg_fn`, returning one row per column and group.

    `agg_fn` must return the same aliases for every column. All aggregates are computed in a
    single pass, and only the results are unpivoted.
    """
    structs = [struct(lit(name).alias(name_column), *agg_fn(name)) for name in columns]
    wide_df = df.groupBy(*by).agg(array(*structs).alias("_rows"))
    return wide_df.select("*", inline("_rows")).drop("_rows")


def indicator_columns(
    df: DataFrame,
    column: str,
    levels: Sequence[object] | None = None,
    prefix: str | None = None,
    max_levels: int = MAX_INDICATOR_COLUMNS,
) -> DataFrame:
    """One-hot encode `column` into ``<prefix><level>`` columns. Nulls encode as all zeros.

    If `levels` is omitted, a Spark job infers them from the data. More than `max_levels` inferred
    levels raise ValueError instead of being truncated. Column names are sanitised to letters,
    digits and underscores, with a numeric suffix on collision. The original level is stored in
    each column's metadata.
    """
    if levels is None:
        levels = _discover_levels(df, column, max_levels)
    prefix = f"{column}_" if prefix is None else prefix
    base_names = [re.sub(r"\W", "_", f"{prefix}{level}") for level in levels]
    indicators = [
        indicator(column, level).alias(name, metadata={"level": str(level)})
        for level, name in zip(levels, deduplicate_names(base_names, df.columns))
    ]
    return df.select("*", *indicators)


def deduplicate_names(names: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Add a numeric suffix to names that match an earlier or `reserved` name, ignoring case."""
    unique_names = []
    seen = {name.lower() for name in reserved}
    for base_name in names:
        name, suffix = base_name, 1
        while name.lower() in seen:
            suffix += 1
            name = f"{base_name}_{suffix}"
        unique_names.append(name)
        seen.add(name.lower())
    return unique_names


def _discover_levels(df: DataFrame, column: str, max_levels: int) -> list:
    levels_df = df.select(as_column(column).alias("level")).dropna().distinct()
    levels = sorted(row.level for row in levels_df.take(max_levels + 1))
    if len(levels) > max_levels:
        raise ValueError(
            f"{column!r} has over {max_levels} levels. Raise max_levels to give each a column, or "
            "encode it as a sparse vector with propensity.ml.encoding."
        )
    return levels
