"""Binary classification metrics for scores and predictions against a 0/1 label.

These functions accept any DataFrame and do not require a model. `by` computes metrics for all
groups at once, treating null as its own group. Rows with a null label or a null or NaN score are
excluded. Results are exact unless the function name contains ``approx``: every distinct score is
a threshold, and tied rows are classified together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from propensity.functions.numbers import nan_to_null, quantile_bin, ratio_or_zero
from propensity.operators.ranking import running_totals
from propensity.sources.frames import local_frame
from propensity.sources.scratch import checkpoint

_QUANTILE_RANK_ERROR = 1 / 5_000


def _filter_valid_predictions(df: DataFrame, score: str, label: str) -> DataFrame:
    return df.where(isnotnull(nan_to_null(score)) & col(label).isin(0, 1))


def compute_threshold_counts(
    df: DataFrame,
    score: str,
    label: str,
    by: Sequence[str] = (),
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Return class counts per distinct score (``threshold``), ranked highest first by ``point``.

    ``positives`` and ``negatives`` count rows at the threshold, ``running_positives`` and
    ``running_negatives`` count rows at or above it, and ``total_positives`` and ``total_negatives``
    count all rows. `tie_break` columns order rows with equal scores into separate points.
    """
    threshold = col(score).cast("double").alias("threshold")
    is_positive = col(label) == 1
    per_score_df = (
        _filter_valid_predictions(df, score, label)
        .groupBy(*by, threshold, *tie_break)
        .agg(
            lit(1).alias("points"),
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
        )
    )
    order_by = [desc("threshold"), *tie_break]
    counts_df = running_totals(
        per_score_df, order_by, ["points", "positives", "negatives"], by
    )
    return counts_df.withColumnRenamed("running_points", "point").drop(
        "points", "total_points"
    )


def _recall() -> Column:
    return try_divide("running_positives", "total_positives")


def _false_positive_rate() -> Column:
    return try_divide("running_negatives", "total_negatives")


def _predicted_positives() -> Column:
    return expr("running_positives + running_negatives")


def _total_count() -> Column:
    return expr("total_positives + total_negatives")


def _precision() -> Column:
    return col("running_positives") / _predicted_positives()


def _add_origin_point(curve_df: DataFrame) -> DataFrame:
    """Add the origin as point 0, with a null threshold and no predicted positives."""
    x, y = curve_df.columns[2:]
    schema = f"point long, threshold double, {x} double, {y} double"
    return local_frame(
        curve_df.sparkSession, [(0, None, 0.0, 0.0)], schema
    ).unionByName(curve_df)


def threshold_metrics(
    df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return true and false positive counts, ``tpr``, ``fpr`` and ``precision`` per threshold."""
    return compute_threshold_counts(df, score, label, by).select(
        *by,
        "point",
        "threshold",
        col("running_positives").alias("true_positives"),
        col("running_negatives").alias("false_positives"),
        _recall().alias("tpr"),
        _false_positive_rate().alias("fpr"),
        _precision().alias("precision"),
    )


def roc_curve(df: DataFrame, score: str, label: str) -> DataFrame:
    """Return the ROC curve from (0, 0). ``fpr`` or ``tpr`` is null if its class is absent."""
    points_df = threshold_metrics(df, score, label)
    return _add_origin_point(points_df.select("point", "threshold", "fpr", "tpr"))


def precision_recall_curve(df: DataFrame, score: str, label: str) -> DataFrame:
    """Return the precision-recall curve, starting at recall 0 with the first point's precision."""
    point = col("point")
    point_with_start = explode(sequence(when(point > 1, point).otherwise(0), point))
    points_df = threshold_metrics(df, score, label).withColumn(
        "point", point_with_start
    )
    return points_df.select(
        "point",
        when(point > 0, col("threshold")).alias("threshold"),
        when(point > 0, col("tpr")).otherwise(0.0).alias("recall"),
        "precision",
    )


def cumulative_gains(df: DataFrame, score: str, label: str) -> DataFrame:
    """Return the fraction of rows ``targeted`` and positives captured (``gain``) per threshold."""
    points_df = compute_threshold_counts(df, score, label).select(
        "point",
        "threshold",
        (_predicted_positives() / _total_count()).alias("targeted"),
        _recall().alias("gain"),
    )
    return _add_origin_point(points_df)


def lift_table(
    df: DataFrame,
    score: str,
    label: str,
    bins: int = 10,
    by: Sequence[str] = (),
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Return ``rows``, ``positives`` and cumulative ``targeted``, ``gain`` and ``lift`` per bin.

    Bins are score quantiles, numbered from the highest scores. Unless `tie_break` columns are
    given, tied scores share a bin, which can leave other bins empty.
    """
    bin_number = quantile_bin(_predicted_positives(), _total_count(), bins).alias("bin")
    per_bin_df = (
        compute_threshold_counts(df, score, label, by, tie_break)
        .groupBy(*by, bin_number)
        .agg(
            F.sum(expr("positives + negatives")).alias("rows"),
            F.sum("positives").alias("positives"),
            F.max(_predicted_positives() / _total_count()).alias("targeted"),
            F.max(_recall()).alias("gain"),
        )
    )
    return per_bin_df.withColumn("lift", col("gain") / col("targeted"))


def score_quality(
    df: DataFrame, score: str, label: str, cutoff: float = 0.5, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``rows``, ``positives``, ``negatives``, ``auc`` and ``accuracy`` for a score column.

    Accuracy treats scores above `cutoff` as positive predictions.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counted as half. It is null if either class is absent. Pair counts are derived from running
    totals without materialising the pairs, and use doubles to avoid overflowing a long.
    """
    positives = zeroifnull(F.sum("positives"))
    negatives = zeroifnull(F.sum("negatives"))
    concordant_pairs = F.sum(expr("negatives * (running_positives - positives / 2)"))
    correct = when(col("threshold") > cutoff, col("positives")).otherwise(
        col("negatives")
    )
    return (
        compute_threshold_counts(df, score, label, by)
        .groupBy(*by)
        .agg(
            (positives + negatives).alias("rows"),
            positives.alias("positives"),
            negatives.alias("negatives"),
            try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
                "auc"
            ),
            try_divide(F.sum(correct), positives + negatives).alias("accuracy"),
        )
    )


def area_under_roc(
    df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``positives``, ``negatives`` and ``auc`` as computed by `score_quality`."""
    return score_quality(df, score, label, by=by).select(
        *by, "positives", "negatives", "auc"
    )


def feature_aucs(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Return the univariate ``auc`` of each ``feature`` over its non-missing ``rows``.

    ``strength`` ignores direction: it is 0.5 for an uninformative feature and 1 for a perfect one.
    """
    feature_cols = [col(feature).cast("double").alias(feature) for feature in features]
    long_df = df.unpivot(label, feature_cols, "feature", "value")
    metrics_df = score_quality(long_df, "value", label, by=["feature"])
    names_df = local_frame(
        df.sparkSession, [(feature,) for feature in features], "feature string"
    )
    auc = col("auc")
    return names_df.join(metrics_df, "feature", "left").select(
        "feature",
        zeroifnull("rows").alias("rows"),
        auc,
        greatest(auc, 1 - auc).alias("strength"),
    )


def accuracy(
    df: DataFrame, prediction: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the fraction of rows where the prediction matches the label."""
    is_correct = (col(prediction) == col(label)).cast("int")
    return df.groupBy(*by).agg(avg(is_correct).alias("accuracy"))


def class_metrics(
    df: DataFrame,
    prediction: str,
    label: str,
    beta: float = 1.0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return per-class metrics, treating each observed ``label`` as the positive class.

    The metrics are ``tp``, ``fp``, ``fn``, ``tn``, ``precision``, ``recall``, ``f_measure`` and
    overall ``accuracy``. The F-measure weights recall `beta` times as much as precision. Ratios
    with a zero denominator are 0.
    """

    def count_outcome(actual: int, predicted: int) -> Column:
        return count_if((col(label) == actual) & (col(prediction) == predicted))

    def build_confusion_matrix(pos_label: int, neg_label: int) -> Column:
        return struct(
            lit(pos_label).alias("label"),
            count_outcome(pos_label, pos_label).alias("tp"),
            count_outcome(neg_label, pos_label).alias("fp"),
            count_outcome(pos_label, neg_label).alias("fn"),
            count_outcome(neg_label, neg_label).alias("tn"),
        )

    counts_df = df.groupBy(*by).agg(
        array(build_confusion_matrix(0, 1), build_confusion_matrix(1, 0)).alias(
            "classes"
        )
    )
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    weighted_tp = tp * (1 + beta**2)
    return (
        counts_df.select(*by, inline("classes"))
        .where(tp + fn > 0)
        .withColumns(
            {
                "precision": ratio_or_zero(tp, tp + fp),
                "recall": ratio_or_zero(tp, tp + fn),
                "f_measure": ratio_or_zero(
                    weighted_tp, weighted_tp + fn * beta**2 + fp
                ),
                "accuracy": (tp + tn) / (tp + fp + fn + tn),
            }
        )
    )


def calibration_table(
    df: DataFrame, probability: str, label: str, bins: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``rows``, ``mean_probability`` and the positive rate (``observed_share``) per ``bin``.

    Probability bins are equal-width and 1-based. For a well-calibrated model, the mean probability
    matches the positive rate.
    """
    bin_number = least(floor(col(probability) * bins) + 1, lit(bins)).cast("int")
    return (
        _filter_valid_predictions(df, probability, label)
        .groupBy(*by, bin_number.alias("bin"))
        .agg(
            count("*").alias("rows"),
            avg(probability).alias("mean_probability"),
            avg(label).alias("observed_share"),
        )
    )


def approx_area_under_roc(
    df: DataFrame, score: str, label: str, num_thresholds: int = 1_000
) -> DataFrame:
    """Return class counts and ``approx_auc``, using `num_thresholds` score quantiles as thresholds.

    Only per-bin counts are shuffled. Each threshold gets its own bin, so ties add no error and
    only pairs between the same two adjacent thresholds can be misranked. The error is bounded by
    the fraction of rows in such an interval: ``1 / num_thresholds``, plus 0.0004 for quantile
    approximation.
    """
    scores_df = checkpoint(
        _filter_valid_predictions(df, score, label).select(score, label)
    )
    quantiles = [step / num_thresholds for step in range(1, num_thresholds)]
    cuts = {0.0, *scores_df.approxQuantile(score, quantiles, _QUANTILE_RANK_ERROR)}
    edges = {
        -math.inf,
        *cuts,
        *(math.nextafter(cut, math.inf) for cut in cuts),
        math.inf,
    }
    bucketizer = Bucketizer(splits=sorted(edges), inputCol="_score", outputCol="_bin")
    # Add 0.0 to normalise -0.0, which Bucketizer's binary search treats as distinct from 0.0.
    binned_df = bucketizer.transform(scores_df.withColumn("_score", col(score) + 0.0))
    return area_under_roc(binned_df, "_bin", label).withColumnRenamed(
        "auc", "approx_auc"
    )


def approx_score_cutoffs(
    df: DataFrame, score: str, percents: Sequence[int]
) -> DataFrame:
    """Return the approximate score ``cutoff`` for each top ``targeted_percent`` of ``rows``.

    Each cutoff is an observed score, with a rank error of at most 0.02% of the row count.
    """
    score_col = nan_to_null(score)
    quantiles = [1 - percent / 100 for percent in percents]
    summary_df = df.agg(
        count(score_col).alias("rows"),
        percentile_approx(score_col, quantiles, round(1 / _QUANTILE_RANK_ERROR)).alias(
            "cutoff"
        ),
    )
    pairs = arrays_zip(lit(list(percents)).alias("targeted_percent"), "cutoff")
    return summary_df.select("rows", inline(pairs)).select(
        "targeted_percent", "rows", "cutoff"
    )
