"""Tests for license scanning. The modified notices are synthetic."""

import random

import pytest

from propensity.llm import jobs
from propensity.llm.license_templates import KEY_PHRASES, NOTICES, Template
from propensity.llm.licenses import scan_licenses
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    replace_words,
    plain_words_of,
    generate_text,
    with_conflicting_columns,
)

[MIT] = [notice for notice in NOTICES if notice.label == "mit"]


def _find_template_matches(text, templates):
    words = plain_words_of(text)
    return sorted(
        (start, template.label)
        for template in templates
        for phrase in [plain_words_of(template.text)]
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    )


def test_short_templates_match_at_exact_offsets(documents):
    rng = random.Random(0)
    fragments = [
        "cc",
        "CC-BY",
        "by",
        "all rights",
        "Reserved.",
        "General Public",
        "license",
        "é",
        "ha",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(100)]
    texts += [*EDGE_CASE_TEXTS, generate_text(1, 30_000) + " cc by", "cc by " * 2_000]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, *[(None, "CC BY")] * 2]
    templates = [
        *KEY_PHRASES,
        Template("word", "license"),
        Template("echo", "ha ha ha"),
    ]
    scanned = scan_licenses(
        with_conflicting_columns(documents(rows=rows)), templates
    ).collect()
    assert_same_rows(
        [
            (doc_id, n_words, [(s.start, s.label) for s in spans])
            for doc_id, n_words, spans in scanned
        ],
        [
            (doc_id, len(plain_words_of(text)), _find_template_matches(text, templates))
            for doc_id, text in rows
        ],
    )


def test_edited_notices_are_merged_and_scrambled_ones_fail_verification(documents):
    words = plain_words_of(MIT.text)
    size = len(words)
    swapped = [
        word
        for i in range(0, size, 6)
        for word in words[i + 3 : i + 6] + words[i : i + 3]
    ]
    padded = [*words[:20], "x", "y", *words[20:35], "z", *words[35:]]
    cases = [
        (words, [(10, 10 + size, 1)]),
        (words * 2, [(10, 10 + size, 1), (10 + size, 10 + 2 * size, 1)]),
        (padded, [(10, 13 + size, size / (size + 3))]),
        (words[:25] + words[28:], [(10, 7 + size, (size - 3) / size)]),
        ([*words[:25], "other", *words[26:]], [(10, 10 + size, (size - 1) / size)]),
        (words[: size // 2], []),
        (swapped, []),
    ]
    texts = [
        " ".join([generate_text(1, 10), *variant, generate_text(2, 10)])
        for variant, _ in cases
    ]
    scanned = (
        scan_licenses(documents(texts), [MIT], max_drift=6).sort("doc_id").collect()
    )
    actual = [
        [(span.start, span.stop, span.score) for span in row.spans] for row in scanned
    ]
    assert actual == [spans for _, spans in cases]


def test_single_edit_length_is_limited_only_by_score_threshold(documents):
    words = plain_words_of(MIT.text)
    shortened = words[:16] + words[22:]
    shortest = words[:16] + words[30:]
    cases = [
        (shortened, [(0, 43, 43 / 49)]),
        (shortest, [(0, 35, 35 / 49)]),
        (words[:16] + words[31:], []),
        ([*words[:25], *["x"] * 21, *words[25:]], [(0, 70, 49 / 70)]),
        ([*words[:25], *["x"] * 22, *words[25:]], []),
        # Spurious hits on nearby alignment diagonals must not invalidate a match or merge two matches.
        ([*words[:3], *["x"] * 19, *shortened[3:]], [(22, 62, 40 / 49)]),
        ([*shortened[:-3], *["x"] * 19, *words[-3:]], [(0, 40, 40 / 49)]),
        (
            [*shortened, *words[27:30], *words[12:15], *shortened],
            [(0, 43, 43 / 49), (49, 92, 43 / 49)],
        ),
    ]
    scanned = scan_licenses(
        documents([" ".join(variant) for variant, _ in cases]), [MIT]
    )
    rows = scanned.sort("doc_id").collect()
    actual = [
        [(span.start, span.stop, span.score) for span in row.spans] for row in rows
    ]
    assert actual == [spans for _, spans in cases]


def test_handles_long_templates_and_repeated_partial_matches(documents):
    long_template = Template("long", " ".join(f"term{i}" for i in range(5_000)))
    repeated_phrase = "free of charge " * 5_000
    texts = [
        replace_words(long_template.text, [100, 2_000]),
        repeated_phrase,
        repeated_phrase + replace_words(MIT.text, [20]),
    ]
    scanned = (
        scan_licenses(documents(texts), [long_template, MIT]).sort("doc_id").collect()
    )
    actual = [[(span.label, span.start) for span in row.spans] for row in scanned]
    assert actual == [[("long", 0)], [], [("mit", 15_000)]]


def test_rejects_template_without_words_but_accepts_empty_template_list(documents):
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(documents(["x"]), [Template("empty", "?!")])
    assert_same_rows(scan_licenses(documents(["cc by"]), []), [(0, 2, [])])


def test_license_report_on_sample_data(spark, sample_dir):
    texts = dict(
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    report = jobs.license_report(spark, sample_dir).collect()
    assert len(report) == len(texts)
    for row in report:
        matches = _find_template_matches(texts[row.doc_id], KEY_PHRASES)
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_bounds = min(starts, default=None), max(starts, default=None)
        assert row[2:6] == (len(matches), *start_bounds, ",".join(labels))
        assert set(labels) <= set(row.labels.split(","))
        assert ("mit" in row.labels) == ("MIT License" in texts[row.doc_id])
        assert row.score == bool(row.labels)
