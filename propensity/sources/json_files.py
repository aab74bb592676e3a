"""Fail-fast readers for trusted JSON, and loaders that quarantine malformed input."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, size, struct, when
from pyspark.sql.types import ArrayType, StructType

from propensity.functions.strict_json import parse_document, parse_object
from propensity.operators.columns import with_column_once
from propensity.sources.parquet import write_and_read

REJECTED = "_rejected_input"


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read JSON Lines, failing on malformed records. Schema inference requires an extra scan."""
    return spark.read.json(path, schema, mode="FAILFAST")


def read_json_multiline(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read files that each contain one object or array of objects, failing on malformed files."""
    return spark.read.json(path, schema, multiLine=True, mode="FAILFAST")


class LoadResult(NamedTuple):
    """Typed records parsed from valid input, and rejected rows with their raw text."""

    records: DataFrame
    rejected: DataFrame


def load_json(raw_df: DataFrame, parse_expr: Column, target: str) -> LoadResult:
    """Parse `raw_df` in one pass and write the result to the new Parquet directory `target`.

    `parse_expr` must evaluate to a record, an array of records, or null for malformed input.
    Records go to the ``status=loaded`` partition, which can be read as a regular table. Malformed
    rows go to ``status=rejected``, with the full input row preserved in the `REJECTED` column.
    """
    is_rejected = col("parsed").isNull()
    parsed_df = with_column_once(raw_df, "parsed", parse_expr).select(
        "parsed",
        when(is_rejected, struct(*raw_df.columns)).alias(REJECTED),
        when(is_rejected, "rejected").otherwise("loaded").alias("status"),
    )
    if isinstance(parsed_df.schema["parsed"].dataType, ArrayType):
        parsed_df = parsed_df.where(is_rejected | (size("parsed") > 0))
        parsed_df = parsed_df.withColumn("parsed", explode_outer("parsed"))
    stored_df = write_and_read(
        parsed_df.select("parsed.*", REJECTED, "status"), target, "status"
    )
    return LoadResult(
        records=stored_df.where(col("status") == "loaded").drop(REJECTED, "status"),
        rejected=stored_df.where(col("status") == "rejected").select(f"{REJECTED}.*"),
    )


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in `folder` as one row with its path (``file``) and contents (``text``)."""
    return _with_file_name(spark.read.text(folder, wholetext=True))


def _with_file_name(df: DataFrame) -> DataFrame:
    return df.select(
        col("_metadata.file_path").alias("file"), col("value").alias("text")
    )


def load_json_lines(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    target: str,
    field_names: Mapping[str, str] | None = None,
    allow_nan: bool = False,
) -> LoadResult:
    """Load the JSON Lines files in `folder` into `target`, quarantining malformed lines.

    See `parse_object` for the validation rules and for `field_names` and `allow_nan`.
    """
    lines = _with_file_name(spark.read.text(folder, lineSep="\n"))
    return load_json(
        lines, parse_object("text", schema, field_names, allow_nan), target
    )


def load_json_documents(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    target: str,
    field_names: Mapping[str, str] | None = None,
    allow_nan: bool = False,
) -> LoadResult:
    """Load the multiline JSON files in `folder` into `target`, quarantining malformed files whole.

    These files are not splittable, so parallelism is limited by the number of files.
    """
    files = read_whole_files(spark, folder)
    return load_json(
        files, parse_document("text", schema, field_names, allow_nan), target
    )
