"""Synthetic text generators and edge cases shared by the corpus operator tests."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENTS = "doc_id long, text string"

SYLLABLES = {
    "aa": "ka ki ko ku ma mi mo mu na ni no nu".split(),
    "bb": "str sch ein ung ber ver keit lich zu pf ß ö".split(),
    "cc": "ж за ли по ст ров ни ка ой щ ы да".split(),
}

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: object, num_words: int, language: str = "aa") -> str:
    """Generate random words of one to four syllables, so a few are common and most are rare."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, positions: list[int], tag: object = "") -> str:
    """Replace the words at `positions` in `text` with new tokens."""
    return " ".join(
        f"new{tag}x{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split `text` into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").translate(_LOWER))


def plain_words_of(text: str | None) -> list[str]:
    """Tokenise like `split_words`, but also split on ASCII punctuation."""
    return split_words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE\u00a0word É é İ 😀 \x00 \x1c \x85",
    "12 + 34",
    "x" * 100_000,
    "again " * 3_000,
    generate_text("long", 30_000),
]

# Null IDs, a duplicate ID with different texts, and an exact duplicate row.
EDGE_CASE_ROWS = [
    (None, generate_text("no id", 30)),
    (None, None),
    (-5, generate_text("first", 30)),
    (-5, generate_text("second", 30)),
    (-6, generate_text("twice", 30)),
    (-6, generate_text("twice", 30)),
]

_CONFLICTING_COLUMNS = """
    key row count size source_size score kept words n_words host path rule verdict target taken
    node component draw quota epoch accepted lang_pred toxic_score scores failed_rule id hash t
""".split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns that collide with operator output and temp columns, plus a dotted name."""
    return df.withColumns(
        {name: lit("extra") for name in [*_CONFLICTING_COLUMNS, "a.b"]}
    )
