"""Skew-aware joins and group means."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
)

BROADCAST_MAX_ROWS = 50_000
BROADCAST_MAX_BYTES = 16 * 2**20

# Skew handling applies only to the most frequent keys. Any other key holds at most 0.1% of the
# rows and is processed normally, so these limits affect performance but not results.
HOT_KEYS = 1_000
HOT_KEY_MIN_ROWS = 500

SALT = "_salt"


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether `df` fits the broadcast limits, reading only up to the row limit."""
    sizes = df.select(octet_length(to_json(struct("*")))).take(BROADCAST_MAX_ROWS + 1)
    return (
        len(sizes) <= BROADCAST_MAX_ROWS
        and sum(row[0] for row in sizes) <= BROADCAST_MAX_BYTES
    )


def collect_if_small(df: DataFrame) -> list[Row] | None:
    """Collect `df` if it fits the broadcast limits, otherwise return None."""
    rows = df.take(BROADCAST_MAX_ROWS + 1)
    is_small = (
        len(rows) <= BROADCAST_MAX_ROWS
        and len(repr(rows).encode()) <= BROADCAST_MAX_BYTES
    )
    return rows if is_small else None


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to `df` if its measured size fits the broadcast limits."""
    return broadcast(df) if is_broadcastable(df) else df


def _all_not_null(keys: Sequence[str]) -> Column:
    return reduce(operator.and_, map(isnotnull, keys))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], mean_of: str | None = None
) -> DataFrame:
    """Return up to `HOT_KEYS` of the most frequent keys with their row counts in ``_rows``.

    If `mean_of` is given, that column's mean is included as ``_hot_mean``. This requires a full
    scan of `df`, so steps on the same rows can reuse a materialised result through `hot`.
    """
    mean_aggs = [avg(mean_of).alias("_hot_mean")] if mean_of else []
    grouped = df.where(_all_not_null(keys)).groupBy(*keys)
    counts_df = grouped.agg(count("*").alias("_rows"), *mean_aggs)
    hot_df = counts_df.where(col("_rows") >= HOT_KEY_MIN_ROWS)
    return hot_df.orderBy(desc("_rows"), *keys).limit(HOT_KEYS)


def _broadcast_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    hot_df: DataFrame | None = None,
    mean_of: str | None = None,
) -> DataFrame:
    """Broadcast the hot keys, computing them from `df` unless `hot_df` is provided."""
    return broadcast(find_hot_keys(df, keys, mean_of) if hot_df is None else hot_df)


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with regular or null keys and rows with hot keys."""
    hot_df = _broadcast_hot_keys(df, keys)
    return df.join(hot_df, list(keys), "left_anti"), df.join(
        hot_df, list(keys), "left_semi"
    )


def _salt_count(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a key's salt bucket count: one per `HOT_KEY_MIN_ROWS` of a hot key's ``_rows``.

    The count is capped at the number needed to spread a key evenly across all shuffle partitions.
    Null keys have no row count and always get the maximum.
    """
    max_salts = 8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = ceil(coalesce("_rows", lit(1)) / HOT_KEY_MIN_ROWS)
    return when(_all_not_null(keys), least(num_salts, lit(max_salts))).otherwise(
        max_salts
    )


def _salt(df: DataFrame, keys: Sequence[str], spread_by: str) -> Column:
    """Return a salt for hot or null keys and 0 otherwise. Deterministic across task retries."""
    return pmod(F.hash(spread_by), _salt_count(df, keys))


def with_salt(
    df: DataFrame, keys: Sequence[str], spread_by: str, hot: DataFrame | None = None
) -> DataFrame:
    """Add a `SALT` column that splits hot and null keys into buckets and is 0 for other keys.

    `hot` is an optional precomputed `find_hot_keys` result for these rows.
    """
    joined_df = df.join(_broadcast_hot_keys(df, keys, hot), list(keys), "left")
    return joined_df.select(
        *df.columns, _salt(df, keys, spread_by).cast("int").alias(SALT)
    )


def explode_salts(hot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per hot key and `SALT` value that `with_salt` can assign to it."""
    salts = sequence(lit(0), _salt_count(hot, keys).cast("int") - 1)
    return hot.select(*keys, explode(salts).alias(SALT))


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    partitions: int | None = None,
) -> DataFrame:
    """Join `fact_df` to a lookup table of any size, salting hot and null keys to avoid skew.

    `how` must be ``left`` or ``inner``. `spread_by` is a high-cardinality column of `fact_df`,
    such as a row ID. Only lookup rows for hot keys are replicated, once per salt. `partitions`
    sets the number of tasks, and therefore the rows sorted per task; by default Spark chooses it.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A salted join is 'left' or 'inner', not {how!r}.")
    keys = list(keys)
    hot_df = _broadcast_hot_keys(fact_df, keys)
    salted_df = fact_df.join(hot_df, keys, "left").withColumn(
        SALT, _salt(fact_df, keys, spread_by)
    )
    salts = explode(sequence(lit(0), _salt_count(fact_df, keys) - 1))
    replicated_df = (
        lookup_df.where(_all_not_null(keys))
        .join(hot_df, keys, "left")
        .withColumn(SALT, salts)
    )
    left, right = salted_df.drop("_rows"), replicated_df.drop("_rows")
    if partitions:
        left, right = (
            side.repartition(partitions, *keys, SALT) for side in (left, right)
        )
    return left.join(right, [*keys, SALT], how).drop(SALT)


def enrich_with_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    partitions: int | None = None,
) -> DataFrame:
    """Left-join a dimension with one row per key onto `fact_df`, preserving the fact row count.

    Uses a broadcast join if the dimension's measured size allows it, and `salted_join` otherwise.
    """
    if is_broadcastable(dim_df):
        return fact_df.join(broadcast(dim_df), list(keys), "left")
    return salted_join(fact_df, dim_df, keys, spread_by, partitions=partitions)


def attach_group_mean(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str,
    spread_by: str,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Add the group mean of `value` as column `name`. Rows with a null key get null.

    Regular groups use a window, which needs one shuffle and no join. Hot groups would overload a
    single task, so their means are pre-aggregated and broadcast, and their rows are salted by the
    high-cardinality column `spread_by`. `hot` is an optional precomputed `find_hot_keys` result
    for these rows and must include the mean of `value`.
    """
    hot = _broadcast_hot_keys(df, keys, hot, mean_of=value)
    salted_df = df.join(hot, list(keys), "left").withColumn(
        SALT, _salt(df, keys, spread_by)
    )
    mean = coalesce("_hot_mean", avg(value).over(Window.partitionBy(*keys, SALT)))
    return salted_df.select(*df.columns, when(_all_not_null(keys), mean).alias(name))


def join_on_key(
    entity_df: DataFrame, dfs: Sequence[DataFrame], key: str, how: str
) -> DataFrame:
    """Join `entity_df` to DataFrames that each have at most one row per `key`.

    Rollups are already partitioned by the join key after aggregation, so they are joined in one
    stage without another shuffle. They grow with `entity_df`, so the sort-merge hint prevents
    Spark from broadcasting one whose size it underestimates.
    """
    return reduce(lambda acc, df: acc.join(df.hint("merge"), key, how), dfs, entity_df)


def filter_by_keys(
    table: DataFrame, batch_df: DataFrame, key: str, exact: bool = True
) -> DataFrame:
    """Return the rows of `table` whose `key` appears in `batch_df`.

    Small key sets use a broadcast semi join, which scans `table` without shuffling it. A left join
    from the batch cannot do this because Spark never broadcasts the preserved side of a join.

    Pass ``exact=False`` if the result will be joined on `key` anyway. `table` is then returned
    unfiltered when the keys are too large to broadcast, avoiding a redundant join.
    """
    keys_df = batch_df.select(key)
    if is_broadcastable(keys_df):
        return table.join(broadcast(keys_df.distinct()), key, "left_semi")
    return table.join(keys_df.distinct(), key, "left_semi") if exact else table


def exclude_existing_keys(df: DataFrame, history_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose `key` is not in `history_df`.

    History is filtered to the incoming key range before the anti join. If keys mostly increase
    over time, Parquet min/max statistics let Spark skip nearly all of it.
    """
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    return df.join(
        history_df.where(col(key).between(min_key, max_key)), key, "left_anti"
    )
