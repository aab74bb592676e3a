"""NaN and infinity handling, and safe arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, nanvl, try_divide

from propensity.functions.names import as_column


def nan_to_null(number: Column | str) -> Column:
    """Return `number` as a double, replacing NaN with null so that aggregates skip it."""
    return nanvl(as_column(number), lit(None))


def is_finite(number: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null input."""
    return F.abs(as_column(number).cast("double")) < math.inf


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(as_column(numerator), as_column(denominator)), lit(0.0))


def quantile_bin(rank: Column | str, total: Column | str, n_bins: int) -> Column:
    """Compute ``ceil(n_bins * rank / total)`` in integer arithmetic to keep bin edges exact."""
    total = as_column(total)
    return call_function("div", as_column(rank) * n_bins + total - 1, total).cast("int")
