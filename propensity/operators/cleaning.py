"""Filter rows by date range or finite values, deduplicate by key and assign dataset splits."""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from math import lcm

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnotnull, lit, max_by, struct, trim, when
from pyspark.sql.types import StringType

from propensity.functions.dates import STANDARD_FORMAT, Formats, parse_timestamp
from propensity.functions.levels import hash_bucket
from propensity.functions.names import as_column, quoted
from propensity.functions.numbers import is_finite
from propensity.operators.columns import with_column_once

Day = dt.date | str


def _next_day(day: Day) -> str:
    return (dt.date.fromisoformat(str(day)) + dt.timedelta(days=1)).isoformat()


def _text_on_or_after(text: Column, start: str) -> Column:
    """Test ``trim(text) >= start``, adding a looser predicate because trimming blocks pushdown."""
    return ((text >= start) | text.startswith(" ")) & (trim(text) >= start)


def _text_before(text: Column, end: str) -> Column:
    return (text < end) & (trim(text) < end)


def filter_period(
    df: DataFrame,
    column: str,
    after: Day | None = None,
    until: Day | None = None,
    time_column: str = "event_time",
    fmt: Formats = STANDARD_FORMAT,
) -> DataFrame:
    """Keep rows whose `column` is a valid timestamp with a date in ``(after, until]``.

    The column may hold dates, timestamps or strings that `parse_timestamp` parses with `fmt`. Its
    wall-clock time is added as `time_column`. Strings in the standard format sort chronologically,
    so their bounds are applied first, allowing predicate pushdown and parsing only rows in range.
    """
    value = as_column(column)
    is_string = isinstance(df.schema[column].dataType, StringType)
    if is_string and fmt != STANDARD_FORMAT:
        parsed_df = with_column_once(df, time_column, parse_timestamp(value, fmt))
        return filter_period(parsed_df, time_column, after, until, time_column)
    if after is not None:
        start = _next_day(after)
        df = df.where(_text_on_or_after(value, start) if is_string else value >= start)
    if until is not None:
        end = _next_day(until)
        df = df.where(_text_before(value, end) if is_string else value < end)
    timestamp = parse_timestamp(value) if is_string else value.cast("timestamp_ntz")
    return with_column_once(df, time_column, timestamp).where(isnotnull(time_column))


def drop_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of `columns` is null, NaN or infinite."""
    return df.where(reduce(operator.and_, map(is_finite, columns)))


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `order_by` (nulls sort lowest).

    Uses an aggregation rather than a window, so duplicates of a hot key merge before the shuffle.
    """
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    max_row = max_by(struct(*value_cols), struct(*map(as_column, order_by)))
    deduped_df = df.groupBy(*map(quoted, keys)).agg(max_row.alias("_winner"))
    return deduped_df.select("*", "_winner.*").select(*map(quoted, df.columns))


def assign_split(
    df: DataFrame,
    key: str,
    weights: Mapping[str, float],
    seed: int,
    column: str = "split",
) -> DataFrame:
    """Assign each row to a named split, with expected split sizes proportional to `weights`.

    The assignment depends only on the row's key and the seed. Unlike ``randomSplit``, it is stable
    under repartitioning, task recomputation and the addition of new rows.
    """
    rational_weights = [
        Fraction(weight).limit_denominator(10_000) for weight in weights.values()
    ]
    if any(weight < 0 for weight in rational_weights) or not any(rational_weights):
        raise ValueError(f"Weights must not be negative or all zero: {weights}")
    ratios = [weight / sum(rational_weights) for weight in rational_weights]
    # Use 100 buckets, or more if needed to represent the ratios exactly.
    num_buckets = lcm(100, *(ratio.denominator for ratio in ratios))
    bucket = hash_bucket(key, seed, num_buckets)
    *split_names, last_split = weights
    upper_bounds = (int(ratio * num_buckets) for ratio in accumulate(ratios))
    cases = [
        when(bucket < bound, name) for name, bound in zip(split_names, upper_bounds)
    ]
    return df.withColumn(column, coalesce(*cases, lit(last_split)))
