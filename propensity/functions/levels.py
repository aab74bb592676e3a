"""Encode categorical values as indicators and buckets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    equal_null,
    lit,
    md5,
    substring,
    when,
)

from propensity.functions.names import as_column


def flag_to_int(flag: Column | str) -> Column:
    """Map the exact strings ``TRUE`` to 1 and ``FALSE`` to 0, and anything else to null."""
    flag = as_column(flag)
    return when(flag == "TRUE", 1).when(flag == "FALSE", 0)


def indicator(value: Column | str, level: object) -> Column:
    """Return 1 where `value` equals `level` and 0 otherwise, using null-safe equality."""
    return equal_null(as_column(value), lit(level)).cast("int")


def bucket_values(
    value: Column | str, buckets: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the name of the first bucket containing `value`, or `default` if unmatched or null."""
    value = as_column(value)
    matches = [when(value.isin(*members), name) for name, members in buckets.items()]
    return coalesce(*matches, lit(default))


def hash_bucket(key: Column | str, seed: int | str, n_buckets: int) -> Column:
    """Hash `key` and `seed` to a deterministic bucket from 0 to ``n_buckets - 1``.

    The bucket is the first eight hex digits of the MD5 of ``<seed>:<key>``, modulo `n_buckets`, so
    any other engine can reproduce it.
    """
    digest = md5(concat(lit(f"{seed}:"), as_column(key).cast("string")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("long") % n_buckets).cast("int")
