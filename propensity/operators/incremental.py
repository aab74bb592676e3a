"""Incremental aggregation that applies inserts and retractions without a full recompute.

Changelog rows carry a ``sign``: 1 for an insert and -1 for a retraction. Means are stored as
additive totals and derived on demand.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, try_divide, when

from propensity.operators.columns import union_all
from propensity.operators.joins import filter_by_keys

# Stores sums of 64-bit integers exactly, so large values can be retracted without precision loss.
EXACT_SUM_TYPE = "decimal(38, 0)"


def mean_delta_aggregates(column: str, whole: bool = False) -> list[Column]:
    """Build changelog aggregates that compute deltas to the totals used for the mean of `column`.

    Set `whole` to sum integers exactly. NaN and infinities cannot be retracted from a sum, so they
    are counted separately: positive infinity as high, negative infinity as low, and NaN as both.
    """
    value = f"double({column})"
    infinity = "double('Infinity')"
    finite_value = f"if(abs({value}) < {infinity}, {value}, 0)"
    amount = f"cast(nvl({column}, 0) as {EXACT_SUM_TYPE})" if whole else finite_value
    delta_exprs = {
        "count": f"if({value} is null, 0, sign)",
        "sum": f"sign * {amount}",
        "high": f"if({value} = {infinity} or isnan({value}), sign, 0)",
        "low": f"if({value} = -{infinity} or isnan({value}), sign, 0)",
    }
    return [
        F.expr(f"sum({expr}) as {column}_{name}") for name, expr in delta_exprs.items()
    ]


def mean_from_totals(column: str) -> Column:
    """Compute the mean from `mean_delta_aggregates` totals, or null if there are no values."""
    has_high = F.expr(f"{column}_high > 0")
    has_low = F.expr(f"{column}_low > 0")
    return (
        when(has_high & has_low, math.nan)
        .when(has_high, math.inf)
        .when(has_low, -math.inf)
        .otherwise(try_divide(col(f"{column}_sum").cast("double"), f"{column}_count"))
    )


def build_group_changelog(
    unchanged_df: DataFrame, added_df: DataFrame, removed_df: DataFrame | None
) -> DataFrame:
    """Return full before (``sign`` -1) and after (``sign`` 1) images of each affected group.

    `unchanged_df` holds the unchanged rows of those groups. Use this for values that depend on a
    row's entire group, such as its deviation from the group mean: compute the value per sign and
    group, then take the signed sum to get the delta.
    """
    changes_df = added_df.withColumn("sign", lit(1))
    if removed_df is not None:
        changes_df = changes_df.unionByName(removed_df.withColumn("sign", lit(-1)))
    return union_all(
        [changes_df, unchanged_df.withColumn("sign", explode(lit([-1, 1])))]
    )


def merge_totals(
    current_df: DataFrame,
    deltas_df: DataFrame,
    key: str,
    maxima: Sequence[str] = (),
    new_keys: bool = True,
) -> DataFrame:
    """Return updated totals for the keys in `deltas_df`, which must have one row per key.

    Deltas are added to the values in `current_df`, except for `maxima` columns, which take the
    greater value. Nulls on either side are ignored, and columns missing from `deltas_df` are
    unchanged. Keys missing from `current_df` are included only if `new_keys` is true.
    """
    delta_cols = [name for name in deltas_df.columns if name != key]
    renamed_df = deltas_df.withColumnsRenamed(
        {name: f"_new_{name}" for name in delta_cols}
    )

    def build_merge_expr(name: str) -> str:
        if name in maxima:
            return f"greatest({name}, _new_{name}) as {name}"
        if name in delta_cols:
            return f"coalesce({name} + _new_{name}, {name}, _new_{name}) as {name}"
        return name

    existing_df = filter_by_keys(current_df, deltas_df, key, exact=False)
    joined_df = renamed_df.join(existing_df, key, "left" if new_keys else "inner")
    return joined_df.selectExpr(*map(build_merge_expr, current_df.columns))
