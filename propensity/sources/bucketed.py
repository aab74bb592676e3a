"""Bucketed Parquet tables, which can be joined on their bucket columns without a shuffle.

Spark keeps bucketing metadata only in its catalog, so each directory is temporarily registered as
an external table while it is written or opened. The session's in-memory catalog is sufficient.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from propensity.functions.names import quoted
from propensity.sources.files import qualify_path


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. External tables keep their files."""
    name = f"propensity_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_bucketed(
    df: DataFrame, path: str, columns: Sequence[str], num_buckets: int
) -> None:
    """Write `df` to the new directory `path` as one sorted file per bucket."""
    writer = df.repartition(num_buckets, *map(quoted, columns)).write
    with _temporary_table(df.sparkSession) as name:
        writer.bucketBy(num_buckets, *columns).sortBy(*columns).saveAsTable(
            name, format="parquet", path=qualify_path(df.sparkSession, path)
        )


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    columns: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read a table written by `write_bucketed`. `path` may be a glob over several directories."""
    with _temporary_table(spark) as name:
        bucket_spec = f"CLUSTERED BY ({', '.join(map(quoted, columns))}) INTO {num_buckets} BUCKETS"
        ddl = f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet {bucket_spec}"
        spark.sql(ddl + " LOCATION {path}", path=qualify_path(spark, path))
        return spark.table(name)
