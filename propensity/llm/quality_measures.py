"""Text measures used by the quality rules, implemented as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from propensity.functions.names import let
from propensity.llm.columns import WORD_PATTERN

REPEAT_WINDOW = 5


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def build_measures(text: Column, words: Column) -> dict[str, Column]:
    """Return measures by name for a non-null `text` and its `words`. Only those used are computed.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: the number of characters from ``#*$%&|<>``;
    - ``n_capitals``: the number of runs of two or more uppercase letters A-Z;
    - ``n_lines`` and ``n_dup_lines``: lines containing a word, and those repeating an earlier line;
    - ``n_repeat_words``: the number of words covered by a 5-gram that occurs more than once.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit("[A-Z]{2,}")),
        "n_lines": size(lines),
        "n_dup_lines": let(lines, _n_duplicates),
        "n_repeat_words": let(let(words, _hash_windows), _count_repeated_words),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def _n_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _hash_windows(words: Column) -> Column:
    """Return a 64-bit hash of each sliding window of `REPEAT_WINDOW` words."""
    start_words = F.slice(words, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0)))
    return transform(
        start_words,
        lambda word, i: xxhash64(
            word, *[words[i + n] for n in range(1, REPEAT_WINDOW)]
        ),
    )


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by duplicate windows, which are found by sorting in O(n log n)."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            before = get(sorted_windows, i - 1)
            after = get(sorted_windows, i + 1)
            return (window["hash"] == before["hash"]) | (
                window["hash"] == after["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)

    windows = transform(
        hashes, lambda value, i: struct(value.alias("hash"), i.alias("start"))
    )
    count = let(let(sort_array(windows), find_duplicate_starts), count_covered_words)
    return when(_n_duplicates(hashes) > 0, count).otherwise(0)
