"""Jobs for train/test splitting and feature encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from propensity.delivery import basetable
from propensity.delivery.basetable import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    SEED,
    SPLIT_WEIGHTS,
)
from propensity.delivery.categories import with_bucket
from propensity.delivery.features import CUTOFF, fill_missing_city
from propensity.delivery.labels import LABEL
from propensity.delivery.tables import KEY, Sources, read_table
from propensity.functions.vectors import unpack_sparse_vector
from propensity.ml.encoding import Encoder, vector_column_name
from propensity.operators.cleaning import Day, assign_split
from propensity.operators.columns import MAX_INDICATOR_COLUMNS, indicator_columns
from propensity.operators.profiling import index_levels
from propensity.sources.parquet import write_and_read
from propensity.sources.scratch import checkpoint, scratch_folder


def discovered_level_indicators(
    spark: SparkSession,
    data_dir: str,
    column: str = "state",
    max_levels: int = MAX_INDICATOR_COLUMNS,
) -> DataFrame:
    """Create a named 0/1 indicator column for each distinct value of a business column.

    Nulls are encoded as all zeros. Raises an error if there are more than `max_levels` values.
    """
    business = read_table(spark, data_dir, "business").select(KEY, column)
    return indicator_columns(business, column, max_levels=max_levels)


def level_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the levels of category bucket, city and state by descending frequency."""
    business = fill_missing_city(read_table(spark, data_dir, "business"))
    bucketed = with_bucket(business, read_table(spark, data_dir, "category_bucket"))
    variables = bucketed.withColumnRenamed("bucket", "category")
    levels = index_levels(variables, ["category", *CATEGORICAL_FEATURES])
    return levels.withColumnRenamed("count", "businesses")


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = tuple(SPLIT_WEIGHTS.values()),
    seed: int = SEED,
) -> DataFrame:
    """Deterministically assign each business to the training or test set."""
    business_ids = read_table(spark, data_dir, "business").select(KEY)
    return assign_split(
        business_ids, KEY, dict(zip(SPLIT_WEIGHTS, weights, strict=True)), seed
    )


def encode_with_training_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode city and state for all businesses, fitting on the training set only.

    Returns each vector's size and active index. Writes the ``vectors`` and the ``encoder`` to
    `output_dir`; reload the encoder with `Encoder.load` to encode new rows.
    """
    output_dir = output_dir or scratch_folder(spark, "one-hot")
    business = fill_missing_city(read_table(spark, data_dir, "business"))
    split_df = basetable.with_split(business.select(KEY, *CATEGORICAL_FEATURES))
    encoder = Encoder.fit(
        split_df.where(col("split") == "train"), (), CATEGORICAL_FEATURES
    )
    encoder.save(f"{output_dir}/encoder")
    vectors = write_and_read(encoder.one_hot(split_df), f"{output_dir}/vectors")
    summary_columns = {}
    for column in CATEGORICAL_FEATURES:
        vector_fields = unpack_sparse_vector(vector_column_name(column))
        summary_columns[f"{column}_slot"] = get(vector_fields["slots"], 0)
        summary_columns[f"{column}_size"] = vector_fields["vector_size"]
    return vectors.withColumns(summary_columns).select(KEY, "split", *summary_columns)


def feature_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: Day = CUTOFF,
) -> DataFrame:
    """Encode the labelled basetable as feature vectors and return them exploded by named slot.

    Writes the training-ready ``vectors`` (one per business, with its label) and the names of their
    ``slots`` to `output_dir`. The least frequent city and state are reference levels with no slot.
    """
    basetable_df = basetable.delivery_basetable(Sources.read(spark, data_dir), cutoff)
    basetable_df = checkpoint(
        basetable.filter_labelled(basetable_df).withColumnRenamed(LABEL, "label")
    )
    encoder = Encoder.fit(
        basetable_df, NUMERIC_FEATURES, CATEGORICAL_FEATURES, drop_last=True
    )
    output_dir = output_dir or scratch_folder(spark, "feature-vectors")
    encoder.slots().write.parquet(f"{output_dir}/slots")
    vectors = encoder.transform(basetable_df).select(KEY, "features", "label")
    vectors = write_and_read(vectors, f"{output_dir}/vectors")
    vector_size = lit(encoder.size).alias("vector_size")
    slots = encoder.explode_slots(vectors, KEY, "label")
    return slots.select(KEY, "slot", "feature", "value", vector_size, "label")
