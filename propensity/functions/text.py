"""Delimited list parsing and tokenization for string columns."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    split,
    substring_index,
    transform,
    trim,
)

from propensity.functions.names import as_column


def first_item(items: Column | str, separator: str = ",") -> Column:
    """Return the untrimmed text before the first separator, or the whole string if it has none."""
    return substring_index(as_column(items), separator, 1)


def list_length(items: Column | str, separator: str = ",") -> Column:
    """Count the items in a delimited string, including empty ones. Null input returns null."""
    return regexp_count(as_column(items), lit(re.escape(separator))) + 1


def list_items(items: Column | str, separator: str = ",") -> Column:
    """Split a delimited string into an array, trimming spaces and dropping empty items."""
    raw_items = split(as_column(items), re.escape(separator))
    return array_remove(transform(raw_items, lambda item: trim(item)), "")


def terms(text: Column | str) -> Column:
    """Lowercase `text` and tokenize it into runs of two or more Unicode letters.

    Digits, apostrophes and combining marks end a token. No Unicode normalization is applied.
    """
    return regexp_extract_all(lower(as_column(text)), lit(r"\p{L}{2,}"), 0)
