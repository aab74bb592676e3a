"""Jobs for classifier training, comparison and batch scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, isnull, struct

from propensity.concurrency import parallel_map
from propensity.delivery.basetable import delivery_basetable
from propensity.delivery.experiment import (
    CLASSIFIERS,
    FORMULA,
    Experiment,
    model_quality,
    score_businesses,
)
from propensity.delivery.features import CUTOFF, build_reviewer_features
from propensity.delivery.labels import LABEL
from propensity.delivery.tables import KEY, Sources, read_table
from propensity.ml.training import Formula, Model
from propensity.operators import evaluation
from propensity.operators.cleaning import Day
from propensity.operators.columns import union_all
from propensity.operators.joins import join_on_key
from propensity.operators.ranking import top_rows_per_group
from propensity.sources.reports import publish_reports
from propensity.sources.scratch import checkpoint, scratch_folder


def _filter_test_split(predictions: DataFrame) -> DataFrame:
    return predictions.where(col("split") == "test").drop("model", "split")


def logistic_delivery_model(
    spark: SparkSession,
    data_dir: str,
    report_dir: str | None = None,
    cutoff: Day = CUTOFF,
) -> DataFrame:
    """Train a logistic regression model and return its test set predictions.

    Reports row count, AUC and accuracy for the training and test sets.
    """
    experiment = Experiment.read(spark, data_dir, cutoff)
    predictions = experiment.predictions({"logistic": experiment.fit("logistic")})
    publish_reports(
        spark, {"model_quality": model_quality(predictions, ["logistic"])}, report_dir
    )
    return _filter_test_split(predictions)


def forest_delivery_model(
    spark: SparkSession,
    data_dir: str,
    report_dir: str | None = None,
    cutoff: Day = CUTOFF,
) -> DataFrame:
    """Train a random forest and return its test set predictions.

    Reports AUC, accuracy and per-class precision, recall and F1 on the test set.
    """
    experiment = Experiment.read(spark, data_dir, cutoff)
    predictions = experiment.predictions({"forest": experiment.fit("forest")}, ["test"])
    reports = {
        "model_quality": model_quality(predictions, ["forest"], ["test"]),
        "class_metrics": evaluation.class_metrics(predictions, "prediction", "label"),
    }
    publish_reports(spark, reports, report_dir)
    return _filter_test_split(predictions)


def boosted_delivery_model(
    spark: SparkSession,
    data_dir: str,
    report_dir: str | None = None,
    cutoff: Day = CUTOFF,
) -> DataFrame:
    """Train gradient-boosted trees and return predictions for both splits to expose overfitting.

    Reports row count, AUC and accuracy for the training and test sets.
    """
    experiment = Experiment.read(spark, data_dir, cutoff)
    predictions = experiment.predictions({"boosted": experiment.fit("boosted")})
    publish_reports(
        spark, {"model_quality": model_quality(predictions, ["boosted"])}, report_dir
    )
    return predictions.drop("model")


def model_comparison(
    spark: SparkSession, data_dir: str, cutoff: Day = CUTOFF
) -> DataFrame:
    """Compare the three classifiers by AUC and accuracy on the training and test sets."""
    experiment = Experiment.read(spark, data_dir, cutoff)
    return model_quality(experiment.predictions(experiment.fit_all()), CLASSIFIERS)


def _test_predictions(spark: SparkSession, data_dir: str, cutoff: Day) -> DataFrame:
    experiment = Experiment.read(spark, data_dir, cutoff)
    return experiment.predictions(experiment.fit_all(), ["test"])


def model_lift_curves(
    spark: SparkSession, data_dir: str, cutoff: Day = CUTOFF
) -> DataFrame:
    """Compute test set gain and lift per classifier and decile."""
    predictions = _test_predictions(spark, data_dir, cutoff)
    deciles = evaluation.lift_table(
        predictions, "probability", "label", by=["model"], tie_break=[KEY]
    )
    return deciles.withColumnsRenamed({"bin": "decile", "rows": "businesses"})


def model_class_metrics(
    spark: SparkSession, data_dir: str, cutoff: Day = CUTOFF
) -> DataFrame:
    """Compute test set confusion counts, precision, recall and F1 per classifier and class."""
    predictions = _test_predictions(spark, data_dir, cutoff)
    metrics = evaluation.class_metrics(predictions, "prediction", "label", by=["model"])
    return metrics.withColumnRenamed("f_measure", "f1")


def model_calibration(
    spark: SparkSession, data_dir: str, cutoff: Day = CUTOFF
) -> DataFrame:
    """Compare predicted and observed delivery rates per classifier across ten probability bins."""
    predictions = _test_predictions(spark, data_dir, cutoff)
    bins = evaluation.calibration_table(
        predictions, "probability", "label", by=["model"]
    )
    return bins.withColumnsRenamed({"bin": "band", "rows": "businesses"})


def audience_model_comparison(
    spark: SparkSession,
    data_dir: str,
    classifier: str = "boosted",
    cutoff: Day = CUTOFF,
) -> DataFrame:
    """Compare a classifier's AUC and accuracy with and without averaged reviewer features."""
    if classifier not in CLASSIFIERS:
        raise ValueError(
            f"The classifier must be one of {list(CLASSIFIERS)}, not {classifier!r}."
        )
    sources = Sources.read(spark, data_dir)
    reviewer_features = build_reviewer_features(
        sources.review, read_table(spark, data_dir, "reviewer"), cutoff
    )
    basetable_df = checkpoint(
        join_on_key(
            delivery_basetable(sources, cutoff), [reviewer_features], KEY, "left"
        )
    )
    formulas = {
        "standard": FORMULA,
        "with_audience": Formula.from_other_columns(basetable_df, KEY, LABEL),
    }

    def fit_and_predict(feature_set: str) -> DataFrame:
        experiment = Experiment(basetable_df, formulas[feature_set])
        return experiment.predictions({feature_set: experiment.fit(classifier)})

    metrics = model_quality(
        union_all(parallel_map(spark, fit_and_predict, formulas)), formulas
    )
    return metrics.withColumnRenamed("model", "features")


def logistic_training_curves(
    spark: SparkSession,
    data_dir: str,
    report_dir: str | None = None,
    cutoff: Day = CUTOFF,
) -> DataFrame:
    """Compute the logistic model's ROC and precision-recall curves on the training set.

    Reports the training AUC.
    """
    experiment = Experiment.read(spark, data_dir, cutoff)
    predictions = experiment.predictions(
        {"logistic": experiment.fit("logistic")}, ["train"]
    )
    metrics = model_quality(predictions, ["logistic"], ["train"])
    publish_reports(spark, {"model_quality": metrics}, report_dir)
    return evaluation.threshold_metrics(predictions, "probability", "label")


def score_unlabelled_businesses(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: Day = CUTOFF,
) -> DataFrame:
    """Score every business whose lockdown status is unknown.

    Saves the logistic model and its encodings to `model_dir`, then scores with the reloaded model.
    """
    all_businesses, experiment = Experiment.with_full_coverage(
        Sources.read(spark, data_dir), cutoff
    )
    model_dir = model_dir or scratch_folder(spark, "model")
    experiment.fit("logistic").save(model_dir)
    predictions = score_businesses(
        Model.load(spark, model_dir), all_businesses.where(isnull(LABEL))
    )
    return predictions.select(
        KEY, "category_food_beverage", "probability", "prediction"
    )


def top_prospects_by_city(
    spark: SparkSession, data_dir: str, k: int = 10, cutoff: Day = CUTOFF
) -> DataFrame:
    """Return each city's top `k` open businesses not known to deliver, by boosted model score."""
    all_businesses, experiment = Experiment.with_full_coverage(
        Sources.read(spark, data_dir), cutoff
    )
    # Use a struct as the join key so that rows with a null state still match.
    prospects = all_businesses.where(
        (col("is_open") == 1) & ~col(LABEL).eqNullSafe(1)
    ).withColumn("place", struct("state", "city"))
    predictions = score_businesses(experiment.fit("boosted"), prospects)
    order_by = [desc("probability"), KEY]
    top_prospects = top_rows_per_group(
        predictions.select("place", KEY, "probability"), ["place"], k, order_by
    )
    city_counts = prospects.groupBy("place").agg(count("*").alias("prospects"))
    return top_prospects.join(city_counts, "place").select(
        "place.*", "rank", KEY, "probability", "prospects"
    )
