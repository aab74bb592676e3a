"""Segment analysis of businesses with and without delivery, and feature selection reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from propensity.delivery import basetable
from propensity.delivery.basetable import NUMERIC_FEATURES
from propensity.delivery.categories import MAIN_FLAGS, with_bucket
from propensity.delivery.features import CUTOFF
from propensity.delivery.labels import LABEL, compute_delivery_shares
from propensity.delivery.tables import Sources, read_table
from propensity.ml.explain import compute_correlations
from propensity.operators.cleaning import Day
from propensity.operators.evaluation import feature_aucs
from propensity.operators.segments import flag_shares, segment_profile


def _labelled_basetable(spark: SparkSession, data_dir: str, cutoff: Day) -> DataFrame:
    return basetable.filter_labelled(
        basetable.delivery_basetable(Sources.read(spark, data_dir), cutoff)
    )


def delivery_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of businesses that offer delivery or takeout in each category bucket."""
    business = with_bucket(
        read_table(spark, data_dir, "business"),
        read_table(spark, data_dir, "category_bucket"),
    )
    return compute_delivery_shares(
        business, read_table(spark, data_dir, "lockdown"), by="bucket"
    )


def label_segment_profile(
    spark: SparkSession, data_dir: str, cutoff: Day = CUTOFF
) -> DataFrame:
    """Compute the mean of each numeric feature, grouped by delivery label."""
    labelled_df = _labelled_basetable(spark, data_dir, cutoff)
    profile = segment_profile(labelled_df, [LABEL], NUMERIC_FEATURES)
    return profile.withColumnsRenamed({LABEL: "label", "rows": "businesses"})


def category_flag_shares(
    spark: SparkSession, data_dir: str, cutoff: Day = CUTOFF
) -> DataFrame:
    """Compute test set shares and positive counts for the food, beauty and nightlife flags."""
    labelled_df = basetable.with_split(_labelled_basetable(spark, data_dir, cutoff))
    shares = flag_shares(labelled_df.where(col("split") == "test"), MAIN_FLAGS, LABEL)
    return shares.withColumnsRenamed({"rows": "businesses", "positives": "delivering"})


def feature_auc_ranking(
    spark: SparkSession, data_dir: str, cutoff: Day = CUTOFF
) -> DataFrame:
    """Compute the univariate AUC of each numeric feature to guide feature selection."""
    labelled_df = basetable.round_centered_mean(
        _labelled_basetable(spark, data_dir, cutoff)
    )
    return feature_aucs(labelled_df, NUMERIC_FEATURES, LABEL).withColumnRenamed(
        "rows", "businesses"
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, cutoff: Day = CUTOFF
) -> DataFrame:
    """Compute pairwise correlations between numeric features to identify redundant ones."""
    return compute_correlations(
        _labelled_basetable(spark, data_dir, cutoff), NUMERIC_FEATURES
    )
