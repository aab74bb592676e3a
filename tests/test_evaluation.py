"""Check evaluation metrics against hand-computed values, brute force and Spark ML evaluators."""

import math
import random

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql.functions import col, monotonically_increasing_id

from propensity.delivery.baseline import read_baseline
from propensity.operators import evaluation
from propensity.plans import scores
from tests import brute_force
from tests.comparison import assert_same_rows

SCHEMA = "score double, label int"


@pytest.fixture(scope="module")
def worked(frame):
    """Return 60 valid rows (5 scores, 12 rows each) and 3 null or NaN rows that must be ignored."""
    positives = {0.9: 12, 0.7: 9, 0.5: 6, 0.3: 3, 0.1: 0}
    rows = [
        (score, int(i < count)) for score, count in positives.items() for i in range(12)
    ]
    return frame([*rows, (None, 1), (math.nan, 0), (0.8, None)], SCHEMA)


def _curve(*columns):
    return list(zip(range(6), [None, 0.9, 0.7, 0.5, 0.3, 0.1], *columns))


def test_curves_match_hand_computed_values(worked):
    recall = [0.0, 0.4, 0.7, 0.9, 1.0, 1.0]
    roc = _curve([0.0, 0.0, 0.1, 0.3, 0.6, 1.0], recall)
    precision_recall = _curve(recall, [1.0, 1.0, 0.875, 0.75, 0.625, 0.5])
    gains = _curve([0.0, 0.2, 0.4, 0.6, 0.8, 1.0], recall)
    assert_same_rows(evaluation.roc_curve(worked, "score", "label"), roc)
    assert_same_rows(
        evaluation.precision_recall_curve(worked, "score", "label"), precision_recall
    )
    assert_same_rows(evaluation.cumulative_gains(worked, "score", "label"), gains)
    assert_same_rows(
        evaluation.score_quality(worked, "score", "label"), [(60, 30, 30, 0.9, 0.8)]
    )


def test_tied_scores_share_lift_bin_unless_tie_break_is_set(worked):
    tied_df = evaluation.lift_table(worked, "score", "label").select(
        "bin", "rows", "lift"
    )
    assert_same_rows(
        tied_df, zip([2, 4, 6, 8, 10], [12] * 5, [2.0, 1.75, 1.5, 1.25, 1.0])
    )
    with_id_df = worked.withColumn("id", monotonically_increasing_id())
    tie_broken_df = evaluation.lift_table(
        with_id_df, "score", "label", tie_break=["id"]
    )
    assert_same_rows(
        tie_broken_df.select("bin", "rows"), [(bin_id, 6) for bin_id in range(1, 11)]
    )


@pytest.mark.parametrize("beta", [1.0, 2.0])
def test_class_metrics_match_spark_ml(worked, beta):
    scored_df = worked.dropna().withColumn(
        "prediction", (col("score") > 0.5).cast("double")
    )
    metrics = evaluation.class_metrics(scored_df, "prediction", "label", beta).collect()
    assert [tuple(row[:5]) for row in metrics] == [(0, 27, 9, 3, 21), (1, 21, 3, 9, 27)]
    for row in metrics:
        evaluator = MulticlassClassificationEvaluator(metricLabel=row.label, beta=beta)
        metric_names = [
            "precisionByLabel",
            "recallByLabel",
            "fMeasureByLabel",
            "accuracy",
        ]
        expected = [
            evaluator.setMetricName(name).evaluate(scored_df) for name in metric_names
        ]
        assert list(row[5:]) == pytest.approx(expected)
    assert evaluation.accuracy(scored_df, "prediction", "label").first().accuracy == 0.8


def test_precision_is_zero_for_never_predicted_class(frame):
    df = frame([(0, 1), (0, 1)], "prediction int, label int")
    metrics_df = evaluation.class_metrics(df, "prediction", "label")
    assert_same_rows(metrics_df, [(1, 0, 0, 2, 0, 0.0, 0.0, 0.0, 0.0)])


def test_auc_is_null_for_single_class(frame):
    df = frame([(0.2, 1), (0.4, 1)], SCHEMA)
    assert_same_rows(evaluation.area_under_roc(df, "score", "label"), [(2, 0, None)])
    assert_same_rows(
        evaluation.approx_area_under_roc(df, "score", "label"), [(2, 0, None)]
    )
    roc_df = evaluation.roc_curve(df, "score", "label")
    assert_same_rows(
        roc_df, [(0, None, 0.0, 0.0), (1, 0.4, None, 0.5), (2, 0.2, None, 1.0)]
    )


def test_calibration_bins_include_zero_and_one(frame):
    df = frame([(0.0, 0), (0.2, 1), (0.5, 1), (1.0, 1), (None, 1)], SCHEMA)
    calibration_df = evaluation.calibration_table(df, "score", "label", bins=2)
    assert_same_rows(calibration_df, [(1, 2, 0.1, 0.5), (2, 2, 0.75, 1.0)])


_SCORE_DISTRIBUTIONS = {
    "smooth": lambda rng, label: rng.gauss(label, 1),
    "few ties": lambda rng, label: float(rng.randint(-2, 2 + label))
    * rng.choice([1, -1, 1]),
    "tight cluster": lambda rng, label: 1 + rng.gauss(label, 1) * 1e-12,
    "far outliers": lambda rng, label: rng.choice(
        [rng.gauss(label, 1)] * 30 + [1e300, -1e300, math.inf, -math.inf]
    ),
    "one hot score": lambda rng, label: rng.choice(
        [0.5, 0.5 + rng.gauss(label, 1) * 1e-6]
    ),
}


@pytest.mark.parametrize("shape", _SCORE_DISTRIBUTIONS)
def test_exact_and_approx_metrics_on_edge_case_distributions(frame, as_if_large, shape):
    rng = random.Random(shape)
    labels = [int(rng.random() < 0.05) for _ in range(20_000)]
    rows = [(_SCORE_DISTRIBUTIONS[shape](rng, label), label) for label in labels]
    df = frame(rows, SCHEMA)
    exact_auc = brute_force.auc(rows)

    assert evaluation.area_under_roc(df, "score", "label").first().auc == pytest.approx(
        exact_auc
    )
    estimate = evaluation.approx_area_under_roc(df, "score", "label").first()
    assert estimate == (
        sum(labels),
        labels.count(0),
        pytest.approx(exact_auc, abs=0.0014),
    )
    cutoffs = evaluation.approx_score_cutoffs(df, "score", range(10, 100, 10)).collect()
    _assert_cutoffs_within_tolerance(cutoffs, [score for score, _ in rows])


def _assert_cutoffs_within_tolerance(cutoffs, values):
    assert [tuple(row[:2]) for row in cutoffs] == [
        (p, len(values)) for p in range(10, 100, 10)
    ]
    assert [row.cutoff for row in cutoffs] == sorted(
        (row.cutoff for row in cutoffs), reverse=True
    )
    for percent, count, cutoff in cutoffs:
        target_rank = count * percent / 100
        tolerance = count / 1_000 + 1
        assert cutoff in values
        assert sum(value > cutoff for value in values) <= target_rank + tolerance
        assert sum(value >= cutoff for value in values) >= target_rank - tolerance


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_approx_jobs_match_spark_ml_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    scored_df = read_baseline(spark, data_dir)
    exact = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        scored_df
    )
    estimate = scores.approx_area_under_roc(spark, data_dir).first().approx_auc
    assert estimate == pytest.approx(exact, abs=0.0014)
    cutoffs = scores.approx_score_cutoffs(spark, data_dir).collect()
    _assert_cutoffs_within_tolerance(
        cutoffs, [row.score for row in scored_df.collect()]
    )


def test_approx_jobs_handle_empty_tables(spark, empty_dir):
    assert_same_rows(scores.approx_area_under_roc(spark, empty_dir), [(0, 0, None)])
    assert scores.approx_score_cutoffs(spark, empty_dir).isEmpty()
