"""Evaluation reports for the baseline score, which serves as the benchmark for trained models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensity.delivery.baseline import BASELINE_CUTOFF, read_baseline
from propensity.operators import evaluation


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve, with one point per distinct score."""
    return evaluation.roc_curve(read_baseline(spark, data_dir), "score", "label")


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curve, with one point per distinct score."""
    return evaluation.precision_recall_curve(
        read_baseline(spark, data_dir), "score", "label"
    )


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return evaluation.area_under_roc(read_baseline(spark, data_dir), "score", "label")


def approx_area_under_roc(
    spark: SparkSession, data_dir: str, thresholds: int = 1_000
) -> DataFrame:
    """Estimate AUC from a downsampled ROC curve, for fast evaluation of very large tables."""
    baseline_df = read_baseline(spark, data_dir)
    return evaluation.approx_area_under_roc(baseline_df, "score", "label", thresholds)


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class confusion counts, precision, recall and F1, plus overall accuracy."""
    metrics = evaluation.class_metrics(
        read_baseline(spark, data_dir), "prediction", "label"
    )
    return metrics.withColumnRenamed("f_measure", "f1")


def cumulative_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of positives captured by each top-scoring fraction of businesses."""
    return evaluation.cumulative_gains(read_baseline(spark, data_dir), "score", "label")


def lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gain and lift per score decile, keeping tied scores in the same decile."""
    deciles = evaluation.lift_table(read_baseline(spark, data_dir), "score", "label")
    return deciles.withColumnsRenamed({"bin": "decile", "rows": "businesses"})


def metrics_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC and accuracy per state to identify where the baseline underperforms."""
    baseline_df = read_baseline(spark, data_dir)
    metrics = evaluation.score_quality(
        baseline_df, "score", "label", BASELINE_CUTOFF, by=["state"]
    )
    return metrics.drop("negatives").withColumnRenamed("rows", "businesses")


def approx_score_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score thresholds for targeting the top 10%, 20%, ..., 90% of businesses."""
    baseline_df = read_baseline(spark, data_dir)
    cutoffs = evaluation.approx_score_cutoffs(baseline_df, "score", range(10, 100, 10))
    return cutoffs.withColumnRenamed("rows", "businesses")
