"""Brute-force reference implementations of the evaluation metrics."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


def auc(samples: Iterable[tuple[float, int]]) -> float | None:
    """Compute the AUC of (score, label) samples by comparing every positive with every negative."""
    samples = list(samples)
    positives, negatives = (
        np.array([s for s, label in samples if label == cls]) for cls in (1, 0)
    )
    if not positives.size or not negatives.size:
        return None
    wins = np.greater.outer(positives, negatives)
    ties = np.equal.outer(positives, negatives)
    return float(wins.mean() + ties.mean() / 2)


def logistic_coefficients(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the maximum-likelihood intercept and coefficients using Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(
            x.T @ (x * (p * (1 - p))[:, None]), x.T @ (labels - p)
        )
    return weights
