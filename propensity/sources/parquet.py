"""Helpers for writing, appending to and streaming plain Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from propensity.operators.joins import exclude_existing_keys
from propensity.sources.files import exists


def write_and_read(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write `df` to the new directory `path` and read it back.

    The result has size statistics, so Spark broadcasts it in a join only if it is actually small.
    """
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_missing(df: DataFrame, path: str, key: str) -> DataFrame:
    """Append rows whose `key` is not already in the table at `path`, and return the full table.

    This is idempotent: rerunning it, even after a partial write, does not duplicate keys.
    """
    spark = df.sparkSession
    if exists(spark, path):
        df = exclude_existing_keys(
            df, spark.read.schema(df.schema).parquet(path), key
        ).select(*df.columns)
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Create a streaming DataFrame from a single Parquet file or a directory of incoming files.

    Each micro-batch reads all pending files, or at most `files_per_batch` if it is set.
    """
    if not exists(spark, path):
        raise FileNotFoundError(f"There is nothing to stream at {path}.")
    parent_dir, _, name = path.rstrip("/").rpartition("/")
    # The file source treats a plain path as a directory, whereas a glob can also match a file.
    glob_pattern = f"{parent_dir or '.'}/{{{name}}}"
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(glob_pattern)
