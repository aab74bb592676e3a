"""Forward feature selection for logistic regression by the Akaike information criterion (AIC).

Each step refits the model once per remaining candidate. The fits share their passes over the data:
each task sums the gradients and Hessians for all candidates, so a step takes about five passes of
Newton's method regardless of the number of candidates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, isnotnull, lit

from propensity.functions.names import as_column
from propensity.ml.encoding import to_numeric_feature
from propensity.ml.training import choose_partition_count
from propensity.session import ship_library
from propensity.sources.scratch import checkpoint

# AIC penalty per additional coefficient, in units of deviance.
AIC_PENALTY = 2.0

_TIE_TOLERANCE = 1e-6
_CONVERGENCE_TOLERANCE = 1e-10
_MAX_ITERATIONS = 200


class SelectionStep(NamedTuple):
    """The model's `deviance` and `log_odds` expression after adding `feature`."""

    feature: str | None
    deviance: float
    log_odds: Column


def forward_selection(
    train_df: DataFrame, candidates: Sequence[str], label: str
) -> list[SelectionStep]:
    """Repeatedly add the best candidate while it reduces the deviance by more than `AIC_PENALTY`.

    Starts from the intercept-only model and converts features with `to_numeric_feature`. Deviances
    within a relative tolerance of 1e-6 are tied, and ties are broken by candidate order. If a
    feature perfectly separates the classes, the limiting deviance is reported.
    """
    ship_library(train_df.sparkSession)
    train_df = train_df.where(isnotnull(as_column(label)))
    row_count, columns = _min_max_scale(train_df, candidates)
    design_df = train_df.select(
        array(*columns).alias("x"), as_column(label).cast("double").alias("y")
    )
    design_df = checkpoint(design_df.repartition(choose_partition_count(row_count)))

    steps, selected, weights = [], [], np.zeros(0)
    remaining = [0]
    while remaining:
        subsets = np.array([[*selected, index] for index in remaining])
        deviances, fitted_weights = _fit_subsets(
            design_df, subsets, np.append(weights, 0)
        )
        improves_aic = deviances < (
            steps[-1].deviance - AIC_PENALTY if steps else np.inf
        )
        if not improves_aic.any():
            break
        best = np.flatnonzero(
            improves_aic & (deviances <= deviances.min() * (1 + _TIE_TOLERANCE))
        )[0]
        selected, weights = subsets[best].tolist(), fitted_weights[best]
        log_odds = sum(
            columns[index] * weight for index, weight in zip(selected, weights.tolist())
        )
        steps.append(
            SelectionStep(
                [None, *candidates][selected[-1]], float(deviances[best]), log_odds
            )
        )
        remaining = [index for index in range(len(columns)) if index not in selected]
    return steps


def _min_max_scale(
    train_df: DataFrame, features: Sequence[str]
) -> tuple[int, list[Column]]:
    """Return the row count, and the intercept and feature columns scaled to [0, 1]."""
    values = [to_numeric_feature(feature) for feature in features]
    row_count, *ranges = train_df.agg(
        count("*"), *[array(F.min(v), F.max(v)) for v in values]
    ).first()
    columns = [
        lit(0.0) if low == high else (value / 2 - low / 2) / (high / 2 - low / 2)
        for value, (low, high) in zip(values, ranges)
    ]
    return row_count, [lit(1.0), *columns]


def _fit_subsets(
    design_df: DataFrame, subsets: np.ndarray, initial_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a model per column subset and return the minimized deviances and fitted weights."""
    weights = np.tile(initial_weights, (len(subsets), 1))
    updates = np.zeros_like(weights)
    deviances = np.full(len(subsets), np.inf)
    unconverged = list(range(len(subsets)))
    for _ in range(_MAX_ITERATIONS):
        stats = _aggregate_newton_stats(
            design_df, subsets[unconverged], (weights + updates)[unconverged]
        )
        for i, (deviance, gradient, hessian) in zip(list(unconverged), stats):
            if deviance > deviances[i] * (1 + _CONVERGENCE_TOLERANCE):
                updates[i] /= 2
                continue
            weights[i], deviances[i] = weights[i] + updates[i], deviance
            updates[i] = _compute_newton_step(gradient, hessian)
            if gradient @ updates[i] < _CONVERGENCE_TOLERANCE * (deviance + 100):
                unconverged.remove(i)
        if not unconverged:
            break
    return deviances, weights


def _compute_newton_step(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Compute the Newton step, using a pseudo-inverse to handle constant and collinear features."""
    scale = 1 / np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1))
    scaled_hessian = hessian * scale * scale[:, None]
    return scale * (
        np.linalg.pinv(scaled_hessian, 1e-13, hermitian=True) @ (scale * gradient)
    )


def _aggregate_newton_stats(
    design_df: DataFrame, subsets: np.ndarray, weights: np.ndarray
) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """Compute each subset's deviance, log-likelihood gradient and negative Hessian in one pass."""
    num_subsets, width = subsets.shape
    shape = (num_subsets, 1 + width + width * width)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            y = batch["y"].to_numpy()
            design_matrix = batch["x"].flatten().to_numpy().reshape(len(y), -1)
            for subset_sums, subset, subset_weights in zip(sums, subsets, weights):
                x = design_matrix[:, subset]
                log_odds = x @ subset_weights
                pos_loss = np.logaddexp(0, -log_odds)
                neg_loss = np.logaddexp(0, log_odds)
                p, q = np.exp(-pos_loss), np.exp(-neg_loss)
                subset_sums[0] += 2 * (y @ pos_loss + (1 - y) @ neg_loss)
                subset_sums[1:] += np.append(
                    (y * q - (1 - y) * p) @ x, (x.T * (p * q)) @ x
                )
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums_df = design_df.mapInArrow(
        aggregate_partition, "cell long, value double"
    )
    cell_sums = partial_sums_df.groupBy("cell").sum("value").toArrow()
    sums = np.zeros(shape)
    sums.ravel()[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy()
    return [
        (row[0], row[1 : 1 + width], row[1 + width :].reshape(width, width))
        for row in sums
    ]
