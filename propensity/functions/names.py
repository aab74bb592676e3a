"""Quoting for column names with dots or spaces, and let bindings for expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, transform


def quoted(name: str) -> str:
    """Escape `name`, so that ``attributes.wifi`` is one column and not a nested field."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: Column | str) -> Column:
    """Resolve a string as an exact column name, or return a Column unchanged."""
    return col(quoted(column)) if isinstance(column, str) else column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating `value` once per row however often `body` references it.

    Inside an array function's lambda, Spark would otherwise re-evaluate it for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]
