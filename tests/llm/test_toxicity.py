"""Tests for the toxicity classifier chain. Nonsense words stand in for offensive terms."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from propensity.llm import classifier_chain, jobs, toxicity
from propensity.llm.classifier_chain import NO_FOLD, ChainSettings, fit_chain
from propensity.llm.telling_words import select_word_features
from propensity.llm.toxicity import fit_toxicity
from propensity.llm.words import hash_words
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)

CATEGORIES = ["insult", "threat", "toxic"]
LABELS = "doc_id long, insult int, threat int, toxic int"


def _labelled_texts(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        is_insult = rng.random() < 0.15
        is_threat = rng.random() < 0.1
        toxic_words = [rng.choice(["Blarg!", "snorf,"])] * is_insult + [
            "zorch"
        ] * is_threat
        text = " ".join(
            [generate_text(rng.random(), rng.randint(5, 200)), *toxic_words]
        )
        yield text, (int(is_insult), int(is_threat), int(is_insult or is_threat))


@pytest.fixture(scope="module")
def training(documents, frame):
    texts, flags = zip(*_labelled_texts(1, 600))
    edge_cases = [
        (None, 1, 1, 1),
        (-1, 1, 1, 1),
        (0, None, None, None),
        (-6, 0, None, 0),
        (-6, 0, 0, 0),
    ]
    labels = frame(
        [(doc_id, *doc_flags) for doc_id, doc_flags in enumerate(flags)] + edge_cases,
        LABELS,
    )
    return with_conflicting_columns(
        documents(texts, EDGE_CASE_ROWS)
    ), with_conflicting_columns(labels)


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training, CATEGORIES)


def test_predicts_all_categories_correctly_on_unseen_texts(model, documents):
    texts, flags = zip(*_labelled_texts(2, 300))
    scored = model.score(documents(texts)).sort("doc_id").collect()
    assert [
        tuple(row[f"{name}_score"] > 0.5 for name in CATEGORIES) for row in scored
    ] == list(flags)


def test_keeps_edge_case_rows_and_detects_trailing_toxic_word(model, documents):
    clean_docs = with_conflicting_columns(documents(EDGE_CASE_TEXTS, EDGE_CASE_ROWS))
    toxic_docs = with_conflicting_columns(
        documents([generate_text("calm", 30_000) + " blarg"])
    )
    assert_same_rows(
        model.drop_toxic(clean_docs.union(toxic_docs), ["toxic"]), clean_docs
    )
    assert model.score(clean_docs).where("doc_id = 0").first().toxic_score == 0


def test_feature_selection_excludes_held_out_fold(frame):
    # Word 1 marks all positives, 2 only fold 0 positives, and 3 negatives; 4 is uninformative.
    rows = [([1, 4, *[2] * (fold == 0)], fold, 1.0) for fold in range(3)] * 20
    rows += [([3, 4], fold, 0.0) for fold in range(3)] * 50 + [([2, 3], 1, None)] * 50
    docs = frame(rows, "words array<long>, fold int, y double")
    selected = select_word_features(docs, ["y"], ChainSettings(folds=3))
    assert [selected[0, fold].tolist() for fold in (NO_FOLD, 0, 1, 2)] == [
        [1, 2],
        [1],
        [1, 2],
        [1, 2],
    ]
    assert select_word_features(docs, ["y"], ChainSettings(3, max_words=1))[
        0, NO_FOLD
    ].tolist() == [1]


def _fit_chain_without_text_features(texts, label, features):
    """Fit two chained classifiers on the same label, the second without word features.

    Return the second classifier's weight on the first one's prediction, and its AUC.
    """
    words = hash_words(pa.array(texts))
    feature_hashes = hash_words(pa.array(features)).values
    vocabularies = defaultdict(
        lambda: feature_hashes[:0],
        {(0, fold): feature_hashes for fold in range(NO_FOLD, 5)},
    )
    labels = np.column_stack([label, label])
    folds = np.arange(len(label)) % 5
    chain = fit_chain(
        words.distinct(), words.sizes, labels, folds, vocabularies, penalty=0.1
    )
    return chain.links[1].weights[-1], brute_force.auc(
        zip(chain.probabilities(words)[:, 1], label)
    )


def test_chain_uses_previous_classifier_predictions():
    texts, flags = zip(*_labelled_texts(4, 600))
    insult_labels = np.array(flags, float)[:, 0]
    weight, auc = _fit_chain_without_text_features(
        texts, insult_labels, ["blarg!", "snorf,"]
    )
    assert weight > 5 and auc > 0.99


def test_chain_ignores_overfitted_previous_classifier():
    texts = [f"unique{i}" for i in range(200)]
    weight, _ = _fit_chain_without_text_features(texts, np.arange(200.0) % 2, texts)
    assert abs(weight) < 0.1


def test_solver_finds_maximum_likelihood_estimate():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(400, 3))
    label = (features @ [1, -2, 0] + rng.logistic(size=400) > 0).astype(float)
    x = np.column_stack([np.ones(400), features])
    coefficients = classifier_chain._fit_ridge_logistic(
        x.dot, x.T.dot, label, penalty=1e-9
    )
    assert coefficients == pytest.approx(
        brute_force.logistic_coefficients(features, label), abs=1e-3
    )


@pytest.mark.parametrize("bound", [{"sample_rows": 100}, {"sample_words": 20}])
def test_training_sample_size_is_bounded(training, monkeypatch, bound):
    monkeypatch.setattr(toxicity, "fit_chain", lambda word_sets, *_: word_sets.n_rows)
    assert 50 < fit_toxicity(*training, CATEGORIES, **bound).chain <= 101


def test_keeps_all_documents_when_labels_are_empty(documents, frame):
    docs = documents(["blarg"])
    assert (
        fit_toxicity(docs, frame([], LABELS), CATEGORIES)
        .drop_toxic(docs, CATEGORIES)
        .count()
        == 1
    )


def test_held_out_accuracy_on_sample_data(spark, large_dir):
    docs, labels = (
        jobs.read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity(docs, labels.where("doc_id % 5 > 0"), ["toxic"])
    held_out = model.score(docs.join(labels.where("doc_id % 5 = 0"), "doc_id"))
    rates = (
        held_out.selectExpr("toxic", "int(toxic_score > 0.5) AS hit")
        .groupBy("toxic")
        .avg("hit")
    )
    positive_rate_by_label = dict(rates.collect())
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.01
