"""Exploratory data profiling jobs for the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last

from propensity.delivery.tables import (
    ATTRIBUTE_PREFIX,
    KEY,
    RAW_TABLES,
    read_with_inferred_schema,
    read_table,
)
from propensity.functions.text import first_item
from propensity.operators import profiling
from propensity.operators.columns import strip_column_prefix, union_named
from propensity.operators.ranking import top_rows
from propensity.operators.sketches import approx_distinct_counts

MAP_BOUNDS = profiling.BoundingBox(south=25, north=52, west=-130, east=-65)

_KEYS_AND_CATEGORIES = {
    "business": [KEY, "city", "state", "is_open"],
    "lockdown": [KEY],
}


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and exact distinct counts for every column of the five raw tables."""
    profiles = {
        t: profiling.column_profile(read_with_inferred_schema(spark, data_dir, t))
        for t in RAW_TABLES
    }
    return union_named(profiles, "table_name")


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every source column, for when exact counts are too expensive."""
    tables = (*RAW_TABLES, "reviewer")
    estimates = {
        t: approx_distinct_counts(read_with_inferred_schema(spark, data_dir, t))
        for t in tables
    }
    return union_named(estimates, "table_name")


def business_completeness(
    spark: SparkSession, data_dir: str, min_share: float = 0.9
) -> DataFrame:
    """Compute each business column's completeness and flag those complete enough for modelling."""
    business = strip_column_prefix(
        read_with_inferred_schema(spark, data_dir, "business"), ATTRIBUTE_PREFIX
    )
    return profiling.completeness_profile(business, min_share)


def key_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key uniqueness and categorical cardinality, counting null as a distinct value."""
    profiles = {
        table: profiling.column_profile(
            read_table(spark, data_dir, table), columns, count_null=True
        )
        for table, columns in _KEYS_AND_CATEGORIES.items()
    }
    counts = union_named(profiles, "table_name").drop("null_count")
    return counts.withColumn("is_unique", col("distinct_count") == col("row_count"))


def business_geo_density(
    spark: SparkSession, data_dir: str, cell_degrees: float = 0.25
) -> DataFrame:
    """Count businesses per grid cell so they can be plotted without collecting every row."""
    business = read_table(spark, data_dir, "business")
    cells = profiling.geo_density(
        business, "latitude", "longitude", MAP_BOUNDS, cell_degrees
    )
    return cells.withColumnRenamed("count", "businesses")


def category_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum and median number of categories per business."""
    stats = profiling.list_length_stats(
        read_table(spark, data_dir, "business"), "categories"
    )
    return stats.toDF("businesses", "max_categories", "median_categories")


def top_categories(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the `k` most frequent business categories, regardless of list position."""
    top_items = profiling.top_list_items(
        read_table(spark, data_dir, "business"), "categories", k
    )
    return top_items.withColumnsRenamed({"item": "category", "count": "mentions"})


def frequent_first_categories(
    spark: SparkSession, data_dir: str, min_count: int = 30
) -> DataFrame:
    """Return the first-listed categories that are frequent enough to justify a bucket rule."""
    first_category = first_item("categories").alias("first_category")
    counts = profiling.frequent_values(
        read_table(spark, data_dir, "business"), first_category, min_count
    )
    return counts.withColumnRenamed("count", "businesses")


def most_reviewed_businesses(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top `k` businesses by lifetime review count."""
    business = read_table(spark, data_dir, "business")
    selected_df = business.select(KEY, "name", "city", "state", "stars", "review_count")
    return top_rows(selected_df, k, [desc_nulls_last("review_count"), KEY])
