"""Load the study's tables from directories of raw JSON files."""

from __future__ import annotations

from pyspark.sql import SparkSession

from propensity.concurrency import parallel_map
from propensity.delivery.tables import JSON_FIELDS, RAW_TABLES, SCHEMAS
from propensity.sources.json_files import (
    LoadResult,
    load_json_documents,
    load_json_lines,
)


def load_raw_table(
    spark: SparkSession,
    table: str,
    input_path: str,
    output_dir: str,
    allow_nan: bool = False,
) -> LoadResult:
    """Load JSON files from `input_path` into `output_dir` using the declared schema of `table`.

    Businesses are read as multi-line JSON and all other tables as JSON Lines. The raw fields
    ``attributes.<name>`` and ``delivery or takeout`` are mapped to the table's column names.
    Malformed input is quarantined with its raw text and source file name.
    """
    loader = load_json_documents if table == "business" else load_json_lines
    return loader(spark, input_path, SCHEMAS[table], output_dir, JSON_FIELDS, allow_nan)


def load_raw_tables(
    spark: SparkSession, input_dir: str, output_dir: str
) -> dict[str, LoadResult]:
    """Load the five raw tables concurrently, each from ``<table>/`` or ``<table>.json``.

    NaN is allowed because full exports often use it for missing coordinates.
    """

    def load_table(table: str) -> LoadResult:
        input_glob = f"{input_dir}/{{{table},{table}.json}}"
        return load_raw_table(
            spark, table, input_glob, f"{output_dir}/{table}", allow_nan=True
        )

    return dict(
        zip(RAW_TABLES, parallel_map(spark, load_table, RAW_TABLES), strict=True)
    )
