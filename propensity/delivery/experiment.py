"""Experiment setup shared by all model jobs: dataset, split, features and classifiers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cached_property, partial
from itertools import product

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from propensity.concurrency import DEFAULT_PARALLELISM
from propensity.delivery import basetable
from propensity.delivery.basetable import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    SEED,
    SPLIT_WEIGHTS,
)
from propensity.delivery.features import CUTOFF
from propensity.delivery.labels import LABEL
from propensity.delivery.tables import KEY, Sources
from propensity.ml.classifiers import boosted_trees, logistic_regression, random_forest
from propensity.ml.explain import compute_linear_importance
from propensity.ml.training import (
    DECISION_THRESHOLD,
    Formula,
    Model,
    TrainingSet,
    predict,
)
from propensity.ml.tuning import CrossValidation
from propensity.operators.cleaning import Day
from propensity.operators.columns import union_named
from propensity.operators.evaluation import score_quality
from propensity.sources.frames import local_frame
from propensity.sources.scratch import checkpoint

FORMULA = Formula(KEY, LABEL, NUMERIC_FEATURES, CATEGORICAL_FEATURES)

SPLITS = tuple(SPLIT_WEIGHTS)

CLASSIFIERS = {
    "logistic": logistic_regression,
    "forest": partial(random_forest, SEED),
    "boosted": partial(boosted_trees, SEED),
}

# The features are collinear: weekday counts sum to their total and bucket flags sum to 1. An
# unregularized fit has no unique coefficients, so apply a small ridge penalty.
_EXPLANATION_REG_PARAM = 0.01


def build_classifiers() -> dict[str, Estimator]:
    """Create a new estimator for each classifier, keyed by name."""
    return {name: factory() for name, factory in CLASSIFIERS.items()}


class Experiment:
    """A train/test split of a basetable's labelled rows.

    The basetable is computed once. Encoders and models are fitted on the training set only.
    """

    def __init__(self, rows: DataFrame, formula: Formula = FORMULA):
        self.formula = formula
        self.rows = checkpoint(basetable.with_split(basetable.filter_labelled(rows)))
        self.train = self.rows.where(col("split") == "train")
        self.test = self.rows.where(col("split") == "test")

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, cutoff: Day = CUTOFF
    ) -> Experiment:
        """Build the basetable from `data_dir` and create an experiment from it."""
        return cls(basetable.delivery_basetable(Sources.read(spark, data_dir), cutoff))

    @classmethod
    def with_full_coverage(
        cls, sources: Sources, cutoff: Day
    ) -> tuple[DataFrame, Experiment]:
        """Build the full-coverage basetable and the experiment in one pass over the sources."""
        joined_df = checkpoint(basetable.join_features(sources, cutoff, "left"))
        full_coverage_df = basetable.conform_to_basetable_schema(
            basetable.fill_missing_activity_counts(joined_df)
        )
        return full_coverage_df, cls(
            basetable.conform_to_basetable_schema(
                basetable.filter_active_businesses(joined_df)
            )
        )

    @cached_property
    def training(self) -> TrainingSet:
        """The encoded training set."""
        return TrainingSet(basetable.round_centered_mean(self.train), self.formula)

    def fit(self, name: str) -> Model:
        """Fit one of the `CLASSIFIERS`."""
        return self.training.fit(CLASSIFIERS[name]())

    def fit_all(self) -> dict[str, Model]:
        """Fit all `CLASSIFIERS` concurrently."""
        return self.training.fit_all(build_classifiers())

    def cross_validation(
        self, num_folds: int, parallelism: int = DEFAULT_PARALLELISM
    ) -> CrossValidation:
        """Set up k-fold cross-validation on the training set with a fixed seed."""
        train_df = basetable.round_centered_mean(self.train)
        return CrossValidation(train_df, self.formula, num_folds, SEED, parallelism)

    def predictions(
        self, models: Mapping[str, Model], splits: Iterable[str] = SPLITS
    ) -> DataFrame:
        """Score `splits` with models fitted on this experiment's training set.

        Return one row per ``model`` and business, with its ``split``, ``label``, ``probability``
        and ``prediction``. The result is checkpointed because multiple reports typically reuse it.
        """
        encoded_df = union_named(
            {split: self._encoded(split) for split in splits}, "split"
        )
        passthrough_columns = [KEY, "split", "label"]
        predictions_by_model = {
            name: predict(model.classifier, encoded_df, passthrough_columns)
            for name, model in models.items()
        }
        return checkpoint(union_named(predictions_by_model, "model"))

    def logistic_importance(self, k: int) -> DataFrame:
        """Return the top `k` features by standardized effect in a ridge logistic regression."""
        model = self.training.fit(logistic_regression(regParam=_EXPLANATION_REG_PARAM))
        return compute_linear_importance(model, self.training, k)

    def _encoded(self, split: str) -> DataFrame:
        if split == "train":
            label = col("label").cast("int")
            return self.training.vectors.select(
                col("key").alias(KEY), label, "features"
            )
        encoded_df = self.training.encoder.transform(
            basetable.round_centered_mean(self.test)
        )
        return encoded_df.select(KEY, col(LABEL).alias("label"), "features")


def score_businesses(
    model: Model, rows: DataFrame, keep_features: bool = False
) -> DataFrame:
    """Apply `Model.score` to rows in the basetable schema. Labels are optional."""
    return model.score(basetable.round_centered_mean(rows), keep_features)


def model_quality(
    predictions: DataFrame, model_names: Iterable[str], splits: Iterable[str] = SPLITS
) -> DataFrame:
    """Compute row counts, AUC and accuracy per model and split, including empty splits."""
    group_columns = ["model", "split"]
    metrics_df = score_quality(
        predictions, "probability", "label", DECISION_THRESHOLD, group_columns
    )
    model_split_pairs = local_frame(
        predictions.sparkSession,
        product(model_names, splits),
        "model string, split string",
    )
    count_exprs = zeroifnull("rows").alias("businesses"), zeroifnull("positives").alias(
        "positives"
    )
    return model_split_pairs.join(metrics_df, group_columns, "left").select(
        *group_columns, *count_exprs, "auc", "accuracy"
    )
