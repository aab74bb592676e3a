"""Cross-validated model selection and hyperparameter tuning. Test data never affects selection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, lit, posexplode, when

from propensity.concurrency import DEFAULT_PARALLELISM
from propensity.delivery.basetable import NUMERIC_FEATURES, round_centered_mean
from propensity.delivery.experiment import (
    CLASSIFIERS,
    SPLITS,
    Experiment,
    build_classifiers,
    score_businesses,
)
from propensity.delivery.features import CUTOFF
from propensity.delivery.labels import LABEL
from propensity.delivery.tables import KEY
from propensity.ml.classifiers import logistic_regression
from propensity.ml.selection import forward_selection
from propensity.ml.training import Formula, TrainingSet
from propensity.ml.tuning import grid_search
from propensity.operators.cleaning import Day
from propensity.operators.columns import union_all
from propensity.operators.evaluation import area_under_roc
from propensity.sources.frames import local_frame
from propensity.sources.reports import publish_reports
from propensity.sources.scratch import checkpoint, scratch_folder

BOOSTED_GRID = {"maxDepth": (2, 4, 6), "maxBins": (20, 60), "maxIter": (10, 20)}
FOREST_GRID = {"numTrees": (150, 300, 500)}

_COLUMN_NAMES = {
    "maxDepth": "max_depth",
    "maxBins": "max_bins",
    "maxIter": "rounds",
    "numTrees": "num_trees",
}


def _run_grid_search(
    experiment: Experiment,
    classifier: str,
    param_grid: Mapping[str, Sequence[int]],
    folds: int,
    state_dir: str | None,
    model_dir: str | None,
    parallelism: int,
) -> DataFrame:
    spark = experiment.rows.sparkSession
    state_dir = state_dir or scratch_folder(spark, "search")
    cv = experiment.cross_validation(folds, parallelism)
    result = grid_search(CLASSIFIERS[classifier](), param_grid, cv, state_dir)
    if model_dir:
        result.model.save(model_dir)
    test_predictions = score_businesses(result.model, experiment.test)
    test_auc = area_under_roc(test_predictions, "probability", LABEL).first()["auc"]

    rows = [
        (*params.values(), auc, params == result.best) for params, auc in result.scores
    ]
    param_schema = ", ".join(f"{_COLUMN_NAMES[name]} int" for name in param_grid)
    df = local_frame(spark, rows, f"{param_schema}, mean_auc double, is_best boolean")
    return df.withColumn("test_auc", when(col("is_best"), lit(test_auc).cast("double")))


def boosted_grid_search(
    spark: SparkSession,
    data_dir: str,
    folds: int = 3,
    state_dir: str | None = None,
    model_dir: str | None = None,
    cutoff: Day = CUTOFF,
    parallelism: int = DEFAULT_PARALLELISM,
) -> DataFrame:
    """Run a grid search over twelve gradient-boosted tree configurations.

    Returns each candidate's mean cross-validated AUC and the best model's test AUC. Rerunning
    with the same `state_dir` resumes an interrupted search, skipping completed candidates. If
    `model_dir` is set, the refitted best model is saved there. `parallelism` is the number of
    concurrent fits.
    """
    experiment = Experiment.read(spark, data_dir, cutoff)
    return _run_grid_search(
        experiment, "boosted", BOOSTED_GRID, folds, state_dir, model_dir, parallelism
    )


def forest_size_search(
    spark: SparkSession,
    data_dir: str,
    folds: int = 3,
    state_dir: str | None = None,
    model_dir: str | None = None,
    cutoff: Day = CUTOFF,
    parallelism: int = DEFAULT_PARALLELISM,
) -> DataFrame:
    """Run a grid search over three random forest sizes.

    Returns each candidate's mean cross-validated AUC and the best model's test AUC. Rerunning
    with the same `state_dir` resumes an interrupted search, skipping completed candidates. If
    `model_dir` is set, the refitted best model is saved there. `parallelism` is the number of
    concurrent fits.
    """
    experiment = Experiment.read(spark, data_dir, cutoff)
    return _run_grid_search(
        experiment, "forest", FOREST_GRID, folds, state_dir, model_dir, parallelism
    )


def cross_validated_predictions(
    spark: SparkSession,
    data_dir: str,
    folds: int = 3,
    report_dir: str | None = None,
    cutoff: Day = CUTOFF,
) -> DataFrame:
    """Return each classifier's out-of-fold probability for every business in the training set.

    Also publishes reports of the AUC per model and fold, and the mean AUC per model.
    """
    cv = Experiment.read(spark, data_dir, cutoff).cross_validation(folds)
    oof_scores = union_all(cv.out_of_fold_scores(build_classifiers()))
    label = col(LABEL).alias("label")
    predictions = checkpoint(
        oof_scores.select("model", KEY, "fold", label, "probability")
    )
    fold_auc = checkpoint(
        area_under_roc(predictions, "probability", "label", by=["model", "fold"])
    )
    mean_auc = fold_auc.groupBy("model").agg(avg("auc").alias("mean_auc"))
    publish_reports(spark, {"fold_auc": fold_auc, "mean_auc": mean_auc}, report_dir)
    return predictions


def forward_variable_selection(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[str] = NUMERIC_FEATURES,
    model_dir: str | None = None,
    cutoff: Day = CUTOFF,
) -> DataFrame:
    """Run forward feature selection by AIC for the logistic model.

    Returns the feature added at each step, with the deviance and AUC per split. Selection uses
    only the training set. The model fitted on the selected features is saved to `model_dir`.
    """
    df = round_centered_mean(Experiment.read(spark, data_dir, cutoff).rows)
    train_df = df.where(col("split") == "train")
    steps = forward_selection(train_df, candidates, LABEL)
    if not train_df.isEmpty():
        formula = Formula(KEY, LABEL, [step.feature for step in steps[1:]])
        model = TrainingSet(train_df, formula).fit(logistic_regression())
        model.save(model_dir or scratch_folder(spark, "model"))

    scores = posexplode(array(*[step.log_odds for step in steps])).alias(
        "step", "score"
    )
    auc_df = area_under_roc(
        df.select("split", LABEL, scores), "score", LABEL, by=["step", "split"]
    )
    step_auc = auc_df.groupBy("step").pivot("split", list(SPLITS)).max("auc")
    step_rows = [
        (index, step.feature, step.deviance) for index, step in enumerate(steps)
    ]
    steps_df = local_frame(
        spark, step_rows, "step int, feature string, deviance double"
    )
    return steps_df.join(
        step_auc.toDF("step", *[f"{split}_auc" for split in SPLITS]), "step", "left"
    )
