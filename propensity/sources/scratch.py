"""Scratch storage for intermediate results that must survive executor loss.

Everything is written under the shared directory set by ``spark.checkpoint.dir`` and can be deleted
once the application has finished.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _get_scratch_root(spark: SparkSession) -> str:
    """Ensure a checkpoint directory is set and return it. Only local mode can use a temp one."""
    sc = spark.sparkContext
    root_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        root_dir = tempfile.mkdtemp(prefix="propensity-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root_dir)
    return root_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path on shared storage without creating the directory."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_scratch_root(spark)}/propensity-{app_id}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise `df` and truncate its lineage, preserving partitions and their row order."""
    _get_scratch_root(df.sparkSession)
    return df.checkpoint()


def scratch_table(df: DataFrame) -> DataFrame:
    """Materialise `df` as a Parquet table on shared storage and read it back.

    Unlike a checkpoint, the result is compressed, has size statistics and supports column pruning.
    """
    path = scratch_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
