"""Factories for the three classifier types; keyword arguments override the default settings."""

from __future__ import annotations

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)


class _ForestModel(RandomForestClassificationModel):
    """A random forest model that creates Python wrappers for its trees lazily.

    PySpark evaluates all cached properties when it lists a model's parameters. With hundreds of
    trees, that can take longer than training.
    """

    @property
    def trees(self):
        return super().trees


class _Forest(RandomForestClassifier):
    def _create_model(self, java_model) -> _ForestModel:
        return _ForestModel(java_model)


def logistic_regression(**settings) -> LogisticRegression:
    """Create an unregularized logistic regression with an intercept and at most 100 iterations."""
    return LogisticRegression(
        **{"maxIter": 100, "regParam": 0.0, "fitIntercept": True} | settings
    )


def random_forest(seed: int, **settings) -> RandomForestClassifier:
    """Create a random forest: 20 trees of depth 5, 32 bins per feature and Gini impurity."""
    defaults = {"numTrees": 20, "maxDepth": 5, "maxBins": 32, "impurity": "gini"}
    return _Forest(seed=seed, **defaults | settings)


def boosted_trees(seed: int, **settings) -> GBTClassifier:
    """Create a GBT classifier: 10 trees of depth 5, 32 bins, step size 0.1 and logistic loss."""
    defaults = {"maxIter": 10, "maxDepth": 5, "maxBins": 32, "stepSize": 0.1}
    return GBTClassifier(seed=seed, lossType="logistic", **defaults | settings)
