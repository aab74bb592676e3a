"""Model interpretation jobs: feature importance, coefficients and prediction profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensity.delivery.basetable import NUMERIC_FEATURES
from propensity.delivery.categories import BUCKET_FLAGS, FOOD, MAIN_FLAGS, with_bucket
from propensity.delivery.experiment import Experiment
from propensity.delivery.features import CUTOFF
from propensity.delivery.labels import LABEL, get_known_labels
from propensity.delivery.tables import KEY, read_table
from propensity.functions.levels import indicator
from propensity.ml.explain import compute_odds_ratios, compute_tree_importance
from propensity.operators.cleaning import Day, drop_non_finite
from propensity.operators.segments import flag_shares, segment_profile


def forest_feature_importance(
    spark: SparkSession, data_dir: str, k: int = 10, cutoff: Day = CUTOFF
) -> DataFrame:
    """Return the top `k` features by random forest importance."""
    experiment = Experiment.read(spark, data_dir, cutoff)
    return compute_tree_importance(experiment.fit("forest"), experiment.training, k)


def logistic_feature_importance(
    spark: SparkSession, data_dir: str, k: int = 10, cutoff: Day = CUTOFF
) -> DataFrame:
    """Return the top `k` features by standardised effect size in the logistic model."""
    return Experiment.read(spark, data_dir, cutoff).logistic_importance(k)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery odds ratios for rating, review count, open status and the food category."""
    numeric_columns = ["stars", "review_count", "is_open"]
    food_flag = BUCKET_FLAGS[FOOD]
    business = drop_non_finite(read_table(spark, data_dir, "business"), numeric_columns)
    labelled_businesses = (
        with_bucket(business, read_table(spark, data_dir, "category_bucket"))
        .withColumn(food_flag, indicator("bucket", FOOD))
        .join(get_known_labels(read_table(spark, data_dir, "lockdown")), KEY)
    )
    return compute_odds_ratios(
        labelled_businesses, [*numeric_columns, food_flag], "label"
    )


def _score_test_set(spark: SparkSession, data_dir: str, cutoff: Day) -> DataFrame:
    experiment = Experiment.read(spark, data_dir, cutoff)
    return experiment.fit("logistic").score(experiment.test)


def predicted_segment_profile(
    spark: SparkSession, data_dir: str, cutoff: Day = CUTOFF
) -> DataFrame:
    """Compute test set feature means, grouped by the logistic model's prediction."""
    scored = _score_test_set(spark, data_dir, cutoff)
    profile = segment_profile(scored, ["prediction"], [*NUMERIC_FEATURES, LABEL])
    return profile.withColumnRenamed("rows", "businesses")


def predicted_category_shares(
    spark: SparkSession, data_dir: str, cutoff: Day = CUTOFF
) -> DataFrame:
    """Compute the food, beauty and nightlife shares of the test set, by logistic prediction."""
    scored = _score_test_set(spark, data_dir, cutoff)
    shares = flag_shares(scored, MAIN_FLAGS, LABEL, by=["prediction"])
    return shares.withColumnsRenamed({"rows": "businesses", "positives": "delivering"})
