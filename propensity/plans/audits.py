"""Data quality audits for the basetable pipeline: dropped, duplicate and ambiguous records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from propensity.delivery import basetable, features
from propensity.delivery.categories import OTHER, with_bucket
from propensity.delivery.features import CUTOFF
from propensity.delivery.labels import (
    LABEL,
    delivery_labels,
    compute_delivery_shares,
    parse_label_reports,
)
from propensity.delivery.tables import KEY, RAW_TABLES, Sources, read_table
from propensity.functions.dates import parse_date, weekday_name
from propensity.operators.cleaning import Day
from propensity.operators.columns import union_named
from propensity.operators.profiling import distinct_values, table_counts


def basetable_join_counts(
    spark: SparkSession, data_dir: str, cutoff: Day = CUTOFF
) -> DataFrame:
    """Count rows and distinct businesses at each stage, from the raw tables to the basetable."""
    sources = Sources.read(spark, data_dir)
    stages = {table: getattr(sources, table) for table in RAW_TABLES} | {
        "business_features": features.business_features(
            sources.business, sources.category_bucket
        ),
        "checkin_features": features.checkin_features(sources.checkin, cutoff),
        "tip_features": features.tip_features(sources.tip, cutoff),
        "review_features": features.review_features(sources.review, cutoff),
        "delivery_labels": delivery_labels(sources.lockdown),
        "delivery_basetable": basetable.delivery_basetable(sources, cutoff),
    }
    column_renames = {"table_name": "stage", "distinct_keys": "distinct_businesses"}
    return table_counts(stages, KEY).withColumnsRenamed(column_renames)


def activity_loss_audit(
    spark: SparkSession, data_dir: str, cutoff: Day = CUTOFF
) -> DataFrame:
    """Count the activity rows used in listed businesses' features and those dropped, by reason."""
    day = parse_date("date").alias("day")
    activity_tables = {
        table: read_table(spark, data_dir, table).select(KEY, "date", day)
        for table in ("checkin", "tip", "review")
    }
    drop_reason = (
        when(isnull(KEY), "null_business")
        .when(isnull("date"), "null_date")
        .when(isnull("day"), "bad_date")
        .when(col("day") <= lit(cutoff).cast("date"), "too_old")
    )
    # Aggregate before the join to avoid skew: even a very active business has only a few rows.
    business_counts = (
        union_named(activity_tables, "source")
        .groupBy("source", drop_reason.alias("flaw"), KEY)
        .count()
    )
    listed_businesses = read_table(spark, data_dir, "business").select(
        KEY, lit("kept").alias("if_listed")
    )
    outcome = coalesce("flaw", "if_listed", lit("unlisted_business")).alias("outcome")
    return (
        business_counts.join(listed_businesses, KEY, "left")
        .groupBy("source", outcome)
        .agg(F.sum("count").alias("row_count"), count(KEY).alias("businesses"))
    )


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find businesses with multiple reports and flag those with conflicting labels."""
    reports = parse_label_reports(read_table(spark, data_dir, "lockdown"))
    counts = reports.groupBy(KEY).agg(
        count("*").alias("reports"),
        count_if(col(LABEL) == 1).alias("true_reports"),
        count_if(col(LABEL) == 0).alias("false_reports"),
        count_if(isnull(LABEL)).alias("unknown_reports"),
    )
    duplicates = counts.where(col("reports") > 1)
    return duplicates.withColumn(
        "conflicting", expr("true_reports > 0 and false_reports > 0")
    )


def observed_levels(
    spark: SparkSession, data_dir: str, cutoff: Day = CUTOFF
) -> DataFrame:
    """List the distinct category buckets, weekdays and labels, for review before encoding."""
    business, rules, checkin, lockdown = (
        read_table(spark, data_dir, table)
        for table in ("business", "category_bucket", "checkin", "lockdown")
    )
    levels = {
        "category": distinct_values(with_bucket(business, rules), "bucket"),
        "week_day": distinct_values(
            features.filter_recent_activity(checkin, cutoff), weekday_name("event_time")
        ),
        "label": distinct_values(delivery_labels(lockdown), LABEL),
    }
    return union_named(levels, "variable")


def unbucketed_categories(
    spark: SparkSession, data_dir: str, min_count: int = 5
) -> DataFrame:
    """Return frequent first categories that match no bucket rule, with their delivery share."""
    business = with_bucket(
        read_table(spark, data_dir, "business"),
        read_table(spark, data_dir, "category_bucket"),
    )
    unmatched = business.where((col("bucket") == OTHER) & isnotnull("first_category"))
    shares = compute_delivery_shares(
        unmatched, read_table(spark, data_dir, "lockdown"), "first_category"
    )
    return shares.where(col("businesses") >= min_count)


def class_balance(
    spark: SparkSession, data_dir: str, cutoff: Day = CUTOFF
) -> DataFrame:
    """Count basetable businesses per label, overall and in each split."""
    basetable_df = basetable.delivery_basetable(Sources.read(spark, data_dir), cutoff)
    return basetable.compute_label_distribution(basetable_df)
