"""Checks for physical plan operators and partition skew that do not scale to very large tables."""

from __future__ import annotations

import contextlib
import io
import re
import threading
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

_FORBIDDEN_OPERATORS = re.compile(
    "EvalPython|InPandas|InArrow|CartesianProduct|BroadcastNestedLoopJoin"
)
_STDOUT_LOCK = threading.Lock()


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``df.explain`` as a string."""
    with _STDOUT_LOCK, contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Python UDFs, Cartesian products or broadcast nested loop joins."""
    violations = _FORBIDDEN_OPERATORS.findall(get_query_plan(df))
    assert not violations, f"The plan contains {sorted(set(violations))}"


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of `df`."""
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()
