"""Strict parsing of timestamps without a time zone.

Parsing is independent of the session's time zone, locale and time parser policy. Invalid input
returns null instead of failing the job.

A format consists of ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm`` and ``ss``, punctuation, and
single-quoted literals. Time fields are optional and default to 0. A string matches a format if the
whole string matches, ignoring surrounding spaces, every number is padded to full width, and the
result is a valid timestamp.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    dayname,
    isnotnull,
    regexp_replace,
    trim,
    when,
)

from propensity.functions.names import as_column

Formats = str | Sequence[str]

STANDARD_FORMAT = "yyyy-MM-dd HH:mm:ss"
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

_DATE_PART_PATTERNS = {"yyyy": r"(?!0000)\d{4}", "MM": r"\d\d", "dd": r"\d\d"}
_TIMESTAMP_PART_PATTERNS = _DATE_PART_PATTERNS | dict.fromkeys(
    ["HH", "mm", "ss"], r"\d\d"
)


def _format_to_regex(fmt: str) -> str:
    """Convert `fmt` to a regular expression with a named group per date or time part."""
    fragments, parts = [], []
    for token in re.finditer(r"'([^']+)'|([A-Za-z'])\2*|.", fmt, re.DOTALL):
        if token[2]:
            parts.append(token[0])
            fragments.append(f"(?<{token[0]}>{_TIMESTAMP_PART_PATTERNS.get(token[0])})")
        else:
            fragments.append(re.escape(token[1] or token[0]))
    if not set(_DATE_PART_PATTERNS) <= set(parts) <= set(
        _TIMESTAMP_PART_PATTERNS
    ) or len(set(parts)) < len(parts):
        raise ValueError(
            f"{fmt!r} needs yyyy, MM and dd, and may have HH, mm and ss, each once."
        )
    return rf"\A{''.join(fragments)}\z"


def _parse_with_format(trimmed: Column, fmt: str) -> Column:
    pattern = _format_to_regex(fmt)
    normalized = trimmed
    if fmt != STANDARD_FORMAT:
        group_refs = {
            part: f"${{{part}}}" for part in re.findall(r"\(\?<(\w+)>", pattern)
        }
        replacement = re.sub(
            r"\w+", lambda match: group_refs.get(match[0], "00"), STANDARD_FORMAT
        )
        normalized = regexp_replace(trimmed, pattern, replacement)
    # A cast alone would also accept date-only strings, zone offsets and the year zero.
    return when(trimmed.rlike(pattern), normalized.try_cast("timestamp_ntz"))


def parse_timestamp(text: Column | str, fmt: Formats = STANDARD_FORMAT) -> Column:
    """Parse `text` as ``timestamp_ntz`` using the first matching format, or return null.

    Times that fall in a daylight saving gap are kept as written.
    """
    trimmed = trim(as_column(text))
    return coalesce(
        *[
            _parse_with_format(trimmed, candidate)
            for candidate in ([fmt] if isinstance(fmt, str) else fmt)
        ]
    )


def parse_date(text: Column | str, fmt: Formats = STANDARD_FORMAT) -> Column:
    """Parse `text` with `parse_timestamp` and return its date, or null if it is invalid."""
    return parse_timestamp(text, fmt).cast("date")


def find_matching_format(text: Column | str, formats: Sequence[str]) -> Column:
    """Return the 1-based index of the first format that matches `text`, or null if none does."""
    matches = [isnotnull(parse_timestamp(text, fmt)) for fmt in formats]
    return coalesce(
        *[when(is_match, index) for index, is_match in enumerate(matches, start=1)]
    )


def weekday_name(time: Column | str) -> Column:
    """Return the weekday name, ``Mon`` to ``Sun``, of a date or ``timestamp_ntz``."""
    return dayname(as_column(time))
