"""Evaluate several sizes of a boosted ensemble by fitting only the largest.

Boosting adds trees sequentially, so a smaller ensemble is an exact prefix of a larger one.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp

from propensity.ml.training import predict


def get_size_parameter(estimator: Estimator) -> str | None:
    """Return the ensemble size parameter if one fit also covers its smaller values, else None."""
    return "maxIter" if isinstance(estimator, GBTClassifier) else None


def suits_paired_levels(estimator: Estimator) -> bool:
    """Return whether every node tries both thresholds of every slot, so pairing loses no splits."""
    return (
        isinstance(estimator, GBTClassifier)
        and estimator.getFeatureSubsetStrategy() == "all"
        and estimator.getMaxBins() >= 3
    )


def fit_and_score(
    estimators: Sequence[Estimator], train_df: DataFrame, validation_df: DataFrame
) -> tuple[DataFrame, list[Column]]:
    """Fit once on `train_df` and score `validation_df` for each estimator.

    The estimators may differ only in the parameter named by `get_size_parameter`. Returns the
    scored DataFrame and, per estimator, an expression over it for the probability of label 1.
    """
    # Copy the estimator: fits run concurrently and estimators are not thread-safe.
    estimator = estimators[0].copy()
    if isinstance(estimator, GBTClassifier):
        return _fit_staged_boosting(
            estimator, [gbt.getMaxIter() for gbt in estimators], train_df, validation_df
        )
    scored_df = predict(estimator.fit(train_df), validation_df, validation_df.columns)
    return scored_df, [col("probability")] * len(estimators)


def _fit_staged_boosting(
    estimator: GBTClassifier, sizes: Sequence[int], train_df: DataFrame, df: DataFrame
) -> tuple[DataFrame, list[Column]]:
    model = estimator.setMaxIter(max(sizes)).fit(train_df)
    df = predict(model, df, df.columns)
    probabilities = {max(sizes): col("probability")}
    smaller_sizes = set(sizes) - {max(sizes)}
    tree_scores = []
    for i in range(max(smaller_sizes, default=0)):
        df = model.trees[i].setPredictionCol(f"_tree_{i}").transform(df)
        tree_scores.append(col(f"_tree_{i}") * model.treeWeights[i])
        if len(tree_scores) in smaller_sizes:
            probabilities[len(tree_scores)] = 1 / (
                1 + exp(-2 * reduce(operator.add, tree_scores))
            )
    return df, [probabilities[size] for size in sizes]
