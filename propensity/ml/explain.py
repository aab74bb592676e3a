"""Model interpretation: feature importances, feature correlations and odds ratios."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, exp

from propensity.functions.numbers import nan_to_null
from propensity.ml.classifiers import logistic_regression
from propensity.ml.encoding import Encoder
from propensity.ml.training import Model, TrainingSet
from propensity.operators.ranking import top_rows
from propensity.sources.frames import local_frame
from propensity.sources.scratch import checkpoint


def _get_top_features(features_df: DataFrame, k: int) -> DataFrame:
    return top_rows(features_df, k, [desc("importance"), "feature"])


def _attach_feature_names(encoder: Encoder, **values: np.ndarray) -> DataFrame:
    """Join the per-slot arrays in `values` to their ``feature`` names."""
    columns = {name: array[: encoder.size] for name, array in values.items()}
    table = pa.table({"slot": np.arange(encoder.size, dtype=np.int32), **columns})
    slots_df = encoder.slots()
    return slots_df.join(slots_df.sparkSession.createDataFrame(table), "slot").drop(
        "slot"
    )


def compute_tree_importance(
    model: Model, training_set: TrainingSet, k: int = 10
) -> DataFrame:
    """Return the top `k` features of a random forest or boosted tree model, with their ``rank``.

    ``importance`` is a feature's share of the decrease in impurity and sums to 1 over all features.
    """
    importances = model.classifier.featureImportances.toArray()
    return _get_top_features(
        _attach_feature_names(training_set.encoder, importance=importances), k
    )


def compute_linear_importance(
    model: Model, training_set: TrainingSet, k: int = 10
) -> DataFrame:
    """Return a logistic model's top `k` features with nonzero importance, and their ``rank``.

    ``importance`` is the absolute ``coefficient`` times the feature's ``std_dev`` in the training
    set, which makes features in different units comparable.
    """
    std_devs = training_set.vectors.agg(Summarizer.std(col("features"))).first()[0]
    coefficients = model.classifier.coefficients.toArray()
    features_df = _attach_feature_names(
        training_set.encoder, coefficient=coefficients, std_dev=std_devs.toArray()
    )
    importance_df = features_df.withColumn(
        "importance", F.abs("coefficient") * col("std_dev")
    )
    return _get_top_features(importance_df.where(col("importance") > 0), k)


def compute_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` of each ``feature`` with every later ``other_feature``.

    Missing values are imputed with 0, as in the models. A constant feature yields null. Each task
    aggregates one small matrix, so no rows are shuffled.
    """
    vectors_df = checkpoint(
        Encoder.fit(df, features, ()).transform(df).select("features")
    )
    if len(vectors_df.take(2)) < 2:
        matrix = np.full((len(features), len(features)), np.nan)
    else:
        matrix = Correlation.corr(vectors_df, "features").first()[0].toArray()
    index_pairs = zip(*np.triu_indices(len(features), k=1))
    rows = [(features[i], features[j], matrix[i, j]) for i, j in index_pairs]
    schema = "feature string, other_feature string, correlation double"
    correlations_df = local_frame(df.sparkSession, rows, schema)
    return correlations_df.withColumn("correlation", nan_to_null("correlation"))


def compute_odds_ratios(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Fit a maximum-likelihood logistic regression of `label` on a few finite-valued `features`.

    Returns one row per ``term``, including the ``intercept``, with its unstandardized
    ``coefficient`` and its ``odds_ratio``; both are null for empty input. Duplicate rows are
    aggregated into one weighted row, which speeds up each pass without changing the optimum.
    """
    distinct_df = df.groupBy(*features, label).agg(count("*").alias("weight"))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    weighted_df = checkpoint(
        assembler.transform(distinct_df).select("features", label, "weight")
    )
    if weighted_df.isEmpty():
        values = [None] * (1 + len(features))
    else:
        estimator = logistic_regression(
            labelCol=label, weightCol="weight", tol=1e-15, maxIter=500
        )
        model = estimator.fit(weighted_df)
        values = [model.intercept, *model.coefficients.toArray().tolist()]
    terms = zip(["intercept", *features], values, strict=True)
    coefficients_df = local_frame(
        df.sparkSession, terms, "term string, coefficient double"
    )
    return coefficients_df.withColumn("odds_ratio", exp("coefficient"))
