"""A rule-based baseline score for testing evaluation reports and exports without training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from propensity.delivery.labels import get_known_labels
from propensity.delivery.tables import KEY, read_table
from propensity.operators.cleaning import drop_non_finite

BASELINE_INPUTS = ("review_count", "is_open", "latitude")
BASELINE_CUTOFF = 65


def compute_baseline_scores(business: DataFrame, lockdown: DataFrame) -> DataFrame:
    """Return labelled businesses with finite inputs, plus ``label``, ``score`` and ``prediction``.

    The score is ``review_count + is_open * latitude``, so ties are common for closed businesses
    and rare for open ones. The prediction is 1 when the score exceeds `BASELINE_CUTOFF`.
    """
    labelled_df = drop_non_finite(business, BASELINE_INPUTS).join(
        get_known_labels(lockdown), KEY
    )
    score = expr("review_count + is_open * latitude")
    return labelled_df.withColumns(
        {"score": score, "prediction": (score > BASELINE_CUTOFF).cast("int")}
    )


def read_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input tables from `data_dir` and apply `compute_baseline_scores`."""
    business, lockdown = (
        read_table(spark, data_dir, table) for table in ("business", "lockdown")
    )
    return compute_baseline_scores(business, lockdown)
