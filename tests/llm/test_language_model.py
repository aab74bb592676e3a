"""Tests for the hidden Markov language model against path enumeration and the forward algorithm."""

import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pytest

from propensity.llm import forward_backward, jobs
from propensity.llm.arrays import RaggedArray, sizes_to_offsets
from propensity.llm.forward_backward import HmmParameters, Trellis
from propensity.llm.language_model import fit_language_model
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def _random_model(n_states, n_symbols):
    dirichlet = np.random.default_rng(0).dirichlet
    return HmmParameters(
        dirichlet([1] * n_states),
        dirichlet([1] * n_states, n_states),
        dirichlet([1] * n_symbols, n_states).T,
    )


def _sequences(sizes, n_symbols):
    return RaggedArray(
        np.random.default_rng(1).integers(n_symbols, size=sum(sizes)),
        sizes_to_offsets(sizes),
    )


def _zeros(model):
    return HmmParameters(*map(np.zeros_like, model))


def _unigram_scores(rows, training_texts):
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), None]
    )
    total_mass = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), sum(
            math.log10((c + 0.5) / total_mass) for c in token_counts
        )


@pytest.mark.parametrize("piece_length", [1, 3, 512])
def test_likelihoods_and_counts_equal_sums_over_all_paths(monkeypatch, piece_length):
    monkeypatch.setattr(forward_backward, "PIECE_LENGTH", piece_length)
    model = _random_model(3, 4)
    sequences = _sequences([7, 1, 3, 6, 2], 4)
    log_likelihoods, expected = [], _zeros(model)
    for symbols in map(sequences.row, range(sequences.n_rows)):
        paths = np.array(list(itertools.product(range(3), repeat=len(symbols))))
        transitions = paths[:, :-1], paths[:, 1:]
        joint_probs = model.initial[paths[:, 0]] * model.transition[transitions].prod(
            axis=1
        )
        joint_probs *= model.emission[symbols, paths].prod(axis=1)
        log_likelihoods.append(math.log10(joint_probs.sum()))
        posteriors = joint_probs / joint_probs.sum()
        np.add.at(expected.initial, paths[:, 0], posteriors)
        np.add.at(expected.transition, transitions, posteriors[:, None])
        np.add.at(expected.emission, (symbols, paths), posteriors[:, None])

    trellis = Trellis(model, sequences)
    counts = _zeros(model)
    trellis.add_expected_counts(counts)
    assert trellis.log10_likelihoods() == pytest.approx(log_likelihoods)
    assert all(map(np.allclose, counts, expected))


def test_long_sequence_likelihood_matches_forward_algorithm():
    model = _random_model(4, 50_000)
    sequences = _sequences([20_000], 50_000)
    expected, state_probs = 0.0, model.initial
    for symbol in sequences.values:
        joint = state_probs * model.emission[symbol]
        expected = expected + math.log10(joint.sum())
        state_probs = joint / joint.sum() @ model.transition
    assert Trellis(model, sequences).log10_likelihoods() == pytest.approx(
        [expected], rel=1e-12
    )


def test_counts_are_exact_for_rare_tokens(documents, as_if_large):
    training_texts = [*EDGE_CASE_TEXTS[:5], *(generate_text(i, 50) for i in range(20))]
    model = fit_language_model(
        with_conflicting_columns(documents(training_texts)), 2, 1, common_tokens=5
    )
    scored = model.score(
        with_conflicting_columns(documents(EDGE_CASE_TEXTS, EDGE_CASE_ROWS))
    ).collect()
    expected = _unigram_scores(
        [*enumerate(EDGE_CASE_TEXTS), *EDGE_CASE_ROWS], training_texts
    )
    assert_same_rows([row[:4] for row in scored], expected)
    assert all(-math.inf < row.score < 0 for row in scored)


def test_untrained_single_state_model_matches_unigram_model(documents):
    model = fit_language_model(
        documents([generate_text(1, 500)]), states=1, iterations=0, common_tokens=20
    )
    vocabulary = model.vocabulary
    model.parameters.emission[:, 0] = vocabulary.symbol_masses / vocabulary.total_mass
    row = model.score(documents([generate_text(2, 300)])).first()
    assert row.score == pytest.approx(row.unigram_score)


def test_training_increases_likelihood_and_is_partition_invariant(documents):
    docs = documents(
        [generate_text(i, 60, lang) for i in range(40) for lang in ("aa", "bb")]
    )
    one_iter_model, two_iter_model = (
        fit_language_model(docs, 3, iterations) for iterations in (1, 2)
    )
    before, after = (
        model.score(docs).groupBy().sum("score").first()[0]
        for model in (one_iter_model, two_iter_model)
    )
    assert before < after
    repartitioned_model = fit_language_model(docs.repartition(5), 3, 1)
    assert all(
        map(np.allclose, one_iter_model.parameters, repartitioned_model.parameters)
    )


def test_job_beats_exact_unigram_baseline_on_held_out_texts(spark, tiny_dir):
    docs = (
        jobs.read_table(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    )
    training_texts = [
        text for doc_id, text in docs if zlib.crc32(str(doc_id).encode()) % 5 != 1
    ]
    rows = jobs.language_model_scores(spark, tiny_dir).collect()
    actual = [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in rows]
    assert_same_rows(actual, _unigram_scores(docs, training_texts))
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9
