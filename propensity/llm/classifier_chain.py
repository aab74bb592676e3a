"""A chain of bag-of-words logistic regressions, each using earlier predictions as features."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd

from propensity.llm.arrays import RaggedArray

LinearMap = Callable[[np.ndarray], np.ndarray]
# Selected feature words, keyed by (category index, held-out fold).
Vocabularies = Mapping[tuple[int, int], np.ndarray]

NO_FOLD = -1

_MAX_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ChainSettings:
    """Hyperparameters for each model in the chain.

    A word is a candidate feature if it is more frequent in the category than outside it, with a G
    statistic of at least `min_evidence`; the top `max_words` are selected. Without this filter,
    spurious correlations would accumulate in long texts. `penalty` is the ridge (L2) penalty.
    """

    folds: int = 5
    min_evidence: float = 15.0
    max_words: int = 1_000
    penalty: float = 0.1

    def __post_init__(self) -> None:
        if self.folds < 2 or self.penalty <= 0:
            raise ValueError(
                f"A chain needs at least 2 folds and a positive penalty: {self}"
            )


@dataclass(frozen=True)
class CategoryModel:
    """Logistic model for one category, with weights for ``words``, then the `context` columns."""

    words: np.ndarray
    weights: np.ndarray

    def probabilities(self, word_sets: RaggedArray, context: np.ndarray) -> np.ndarray:
        word_indices = _lookup_word_indices(word_sets, self.words)
        word_logits = word_indices.sums(self.weights[word_indices.values])
        return _sigmoid(word_logits + context @ self.weights[len(self.words) :])


@dataclass(frozen=True)
class ClassifierChain:
    """The fitted models, in prediction order."""

    links: tuple[CategoryModel, ...]

    def probabilities(self, words: RaggedArray) -> np.ndarray:
        """Return predicted probabilities, with one row per text and one column per category."""
        vocabulary = np.concatenate([model.words for model in self.links])
        word_sets = words.where(pd.Index(words.values).isin(vocabulary)).distinct()
        context = _build_initial_context(words.sizes)
        for model in self.links:
            context = np.column_stack(
                [context, model.probabilities(word_sets, context)]
            )
        return context[:, -len(self.links) :]


def fit_chain(
    word_sets: RaggedArray,
    n_words: np.ndarray,
    labels: np.ndarray,
    folds: np.ndarray,
    vocabularies: Vocabularies,
    penalty: float,
) -> ClassifierChain:
    """Fit one model per column of `labels`, whose values are 1, 0 or NaN (unlabeled).

    At inference time, later models receive predictions for texts the earlier ones were not trained
    on. To match that distribution, they are trained on out-of-fold predictions.
    """
    context = _build_initial_context(n_words)
    models = []
    for category, y in enumerate(labels.T):
        models.append(
            _fit_category_model(
                word_sets, vocabularies[category, NO_FOLD], context, y, penalty
            )
        )
        if len(models) == labels.shape[1]:
            break
        out_of_fold = np.empty(len(y))
        for fold in np.unique(folds):
            y_train = np.where(folds == fold, np.nan, y)
            model = _fit_category_model(
                word_sets, vocabularies[category, fold], context, y_train, penalty
            )
            np.copyto(
                out_of_fold,
                model.probabilities(word_sets, context),
                where=folds == fold,
            )
        context = np.column_stack([context, out_of_fold])
    return ClassifierChain(tuple(models))


def _build_initial_context(n_words: np.ndarray) -> np.ndarray:
    """Build an intercept column and a log10 length feature centered at about 100 words."""
    return np.column_stack([np.ones(len(n_words)), np.log10(1 + n_words) - 2])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _lookup_word_indices(word_sets: RaggedArray, vocabulary: np.ndarray) -> RaggedArray:
    """Map each row's words to indices in `vocabulary`, dropping out-of-vocabulary words."""
    indices = pd.Index(vocabulary).get_indexer(word_sets.values)
    return RaggedArray(indices, word_sets.offsets).where(indices >= 0)


def _fit_category_model(
    word_sets: RaggedArray,
    words: np.ndarray,
    context: np.ndarray,
    y: np.ndarray,
    penalty: float,
) -> CategoryModel:
    word_indices = _lookup_word_indices(word_sets, words)
    rows = word_indices.owners

    def matvec(weights: np.ndarray) -> np.ndarray:
        word_logits = np.bincount(rows, weights[word_indices.values], len(y))
        return word_logits + context @ weights[len(words) :]

    def rmatvec(v: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(word_indices.values, v[rows], len(words)), v @ context
        )

    return CategoryModel(words, _fit_ridge_logistic(matvec, rmatvec, y, penalty))


def _fit_ridge_logistic(
    matvec: LinearMap, rmatvec: LinearMap, y: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights by Newton's method, given products with the feature matrix and its transpose."""
    is_labeled = ~np.isnan(y)
    targets = np.nan_to_num(y)

    def compute_loss(weights: np.ndarray) -> float:
        logits = matvec(weights)
        return (
            is_labeled @ (np.logaddexp(0, logits) - targets * logits)
            + penalty / 2 * weights @ weights
        )

    weights = np.zeros_like(rmatvec(targets))
    for _ in range(_MAX_NEWTON_STEPS):
        predicted = _sigmoid(matvec(weights))
        gradient = rmatvec(is_labeled * (predicted - targets)) + penalty * weights
        if np.abs(gradient).max() < 1e-3:
            break
        variance = is_labeled * predicted * (1 - predicted)
        step = _solve_conjugate_gradient(
            lambda v: rmatvec(variance * matvec(v)) + penalty * v, gradient
        )
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
    return weights


def _solve_conjugate_gradient(matvec: LinearMap, rhs: np.ndarray) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by conjugate gradients, to a relative residual of 1%."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (residual_sq := residual @ residual) > 1e-4 * (rhs @ rhs):
        product = matvec(direction)
        step_size = residual_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_sq * direction
    return solution
