"""Derive the target label from status reports that may be duplicated or conflicting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull

from propensity.delivery.tables import KEY
from propensity.functions.levels import flag_to_int

LABEL = "delivery_takeout"


def parse_label_reports(lockdown: DataFrame) -> DataFrame:
    """Drop reports with a null business id and parse the flag as 1, 0 or null (unknown)."""
    reports = lockdown.where(isnotnull(KEY))
    return reports.select(KEY, flag_to_int("delivery_or_takeout").alias(LABEL))


def delivery_labels(lockdown: DataFrame) -> DataFrame:
    """Aggregate reports to one label per business, preferring 1, then 0, then null."""
    return parse_label_reports(lockdown).groupBy(KEY).agg(F.max(LABEL).alias(LABEL))


def get_known_labels(lockdown: DataFrame) -> DataFrame:
    """Return the businesses whose ``label`` is 0 or 1."""
    return (
        delivery_labels(lockdown)
        .where(isnotnull(LABEL))
        .withColumnRenamed(LABEL, "label")
    )


def compute_delivery_shares(
    business: DataFrame, lockdown: DataFrame, by: str
) -> DataFrame:
    """Compute the ``businesses``, ``labelled`` and ``delivering`` counts per group, and the
    ``delivery_share`` among labelled businesses."""
    return (
        business.join(delivery_labels(lockdown), KEY, "left")
        .groupBy(by)
        .agg(
            count("*").alias("businesses"),
            count(LABEL).alias("labelled"),
            count_if(col(LABEL) == 1).alias("delivering"),
            avg(LABEL).alias("delivery_share"),
        )
    )
