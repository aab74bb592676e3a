"""Tests for language identification, using three synthetic languages and the sample dataset."""

import pytest

from propensity.llm import jobs
from propensity.llm.language_id import fit_languages
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def training(frame):
    rows = [
        (lang, generate_text(seed, 100, lang))
        for lang in SYLLABLES
        for seed in range(60)
    ]
    edge_cases = [
        (None, generate_text(0, 50)),
        ("aa", None),
        ("digits", "123"),
        *rows[:3],
    ]
    return with_conflicting_columns(
        frame(rows + edge_cases, "lang string, text string")
    )


@pytest.fixture(scope="module")
def identifier(training):
    return fit_languages(training)


def _identify_languages(identifier, docs):
    return identifier.identify(with_conflicting_columns(docs)).sort("doc_id").collect()


def test_identifies_unseen_texts_regardless_of_length_and_case(identifier, documents):
    cases = [
        (lang, generate_text("new", size, lang))
        for lang in SYLLABLES
        for size in (12, 200, 40_000)
    ]
    cases += [
        (lang, generate_text("loud", 50, lang).upper().replace(" ", "!! | "))
        for lang in SYLLABLES
    ]
    rows = _identify_languages(identifier, documents([text for _, text in cases]))
    assert [(row.lang_pred, row.accepted) for row in rows] == [
        (lang, True) for lang, _ in cases
    ]


def test_prediction_uses_full_text(identifier, documents):
    [row] = _identify_languages(
        identifier,
        documents([f"{generate_text(1, 2_000)} {generate_text(1, 9_000, 'bb')}"]),
    )
    assert row.lang_pred == "bb"


def test_rejects_low_margins_and_breaks_ties_by_language_frequency(
    identifier, documents
):
    unknown_text = "the quick brown fox jumps over a lazy dog while we watch from above"
    unknown, tie = _identify_languages(identifier, documents([unknown_text, "q"]))
    assert not unknown.accepted and unknown.lang_pred in SYLLABLES
    assert (tie.lang_pred, tie.score, tie.accepted) == ("aa", 0, False)


def test_texts_without_letters_are_undetermined(identifier, documents):
    for row in _identify_languages(
        identifier, documents(EDGE_CASE_TEXTS, EDGE_CASE_ROWS)
    ):
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (row.lang_pred != "und") == has_letter
        assert 0 <= row.score <= has_letter


def test_handles_invalid_utf8(identifier, documents):
    malformed = documents([generate_text(1, 50)]).selectExpr(
        "doc_id", "text || string(X'FFC3') AS text"
    )
    assert identifier.identify(malformed).select("lang_pred").first() == ("aa",)


def test_drop_unidentified_preserves_columns_and_duplicate_rows(identifier, documents):
    docs = with_conflicting_columns(documents(["", "12"], EDGE_CASE_ROWS))
    assert_same_rows(identifier.drop_unidentified(docs), docs.where("length(text) > 2"))


def test_dictionaries_are_bounded_and_deterministic(training, identifier):
    assert fit_languages(training.repartition(3)) == identifier
    dictionaries = fit_languages(
        training, dictionary_bytes=500, sample_rows=20
    ).dictionaries
    assert [450 < len(content) <= 501 for content in dictionaries.values()] == [
        True
    ] * 3
    with pytest.raises(ValueError, match="max_languages"):
        fit_languages(training, max_languages=2)


def test_duplicates_do_not_shrink_training_sample(frame):
    rows = [("aa", generate_text(seed, 30)) for seed in range(200)]
    baseline, with_duplicates = (
        fit_languages(
            frame(train_rows, "lang string, text string"), sample_rows=50
        ).dictionaries
        for train_rows in (rows, rows + rows[:1] * 20_000)
    )
    assert list(baseline) == ["aa"]
    assert with_duplicates == baseline


def test_handles_single_language_and_empty_training_sets(training, documents):
    docs = documents([generate_text("new", 100), generate_text("new", 100, "cc")])
    single_lang_preds = _identify_languages(
        fit_languages(training.where("lang = 'aa'")), docs
    )
    assert [(row.lang_pred, row.accepted) for row in single_lang_preds] == [
        ("aa", True),
        ("aa", False),
    ]
    no_lang_preds = _identify_languages(fit_languages(training.limit(0)), docs)
    assert [(row.lang_pred, row.score) for row in no_lang_preds] == [("und", 0)] * 2


def test_held_out_accuracy_on_sample(spark, sample_dir):
    docs = jobs.read_table(spark, sample_dir, "documents")
    predictions = (
        jobs.language_predictions(spark, sample_dir)
        .where("held_out")
        .join(docs, "doc_id")
    )
    correct = [row.lang_pred == row.lang for row in predictions.collect()]
    assert sum(correct) > 0.97 * len(correct) > 150


def test_accepts_short_high_quality_texts(spark, large_dir):
    docs, labels = (
        jobs.read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    short_docs = docs.join(labels, "doc_id").where(
        "quality = 1 AND n_chars BETWEEN 100 AND 500"
    )
    predictions = jobs.train_language_identifier(spark, large_dir).identify(short_docs)
    accepted = [row.accepted for row in predictions.collect()]
    assert sum(accepted) > 0.99 * len(accepted) > 150
