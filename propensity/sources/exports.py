"""JSON and CSV exports that round-trip losslessly.

Both writers fail if the output directory already exists, and both convert Spark ML vectors to
dense numeric arrays so that tools outside Spark can read them.
"""

from __future__ import annotations

import uuid

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from propensity.functions.names import as_column

# RFC 4180 quoting. A fixed line separator stops the parser from rewriting line breaks in values.
_CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def vectors_to_arrays(df: DataFrame) -> DataFrame:
    """Replace every vector column by a dense ``array<double>``."""
    vector_cols = [
        field.name for field in df.schema if isinstance(field.dataType, VectorUDT)
    ]
    return df.withColumns(
        {name: vector_to_array(as_column(name)) for name in vector_cols}
    )


def _repartition_for_output(df: DataFrame, files: int | None) -> DataFrame:
    # coalesce() would avoid the shuffle, but would also reduce upstream parallelism.
    return df if files is None else df.repartition(files)


def _nested_fields(schema: StructType) -> list[StructField]:
    return [
        f for f in schema if isinstance(f.dataType, ArrayType | MapType | StructType)
    ]


def write_json(
    df: DataFrame, path: str, compression: str = "gzip", files: int | None = None
) -> None:
    """Write `df` as JSON Lines, optionally repartitioning to `files` output files."""
    output_df = vectors_to_arrays(_repartition_for_output(df, files))
    output_df.write.json(path, compression=compression, ignoreNullFields=False)


def write_csv(
    df: DataFrame, path: str, header: bool = True, files: int | None = None
) -> None:
    """Write `df` as CSV, optionally repartitioning to `files` output files.

    Vectors and nested values are encoded as JSON. Nulls are written as empty fields and empty
    strings as ``""``.
    """
    output_df = vectors_to_arrays(_repartition_for_output(df, files))
    json_cols = {
        f.name: to_json(as_column(f.name)) for f in _nested_fields(output_df.schema)
    }
    output_df.withColumns(json_cols).write.options(**_CSV_DIALECT).csv(
        path, header=header
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, header: bool = True
) -> DataFrame:
    """Read CSV files written by `write_csv`, restoring the types in `schema`."""
    nested = _nested_fields(schema)
    csv_schema = StructType(
        [
            StructField(field.name, StringType()) if field in nested else field
            for field in schema
        ]
    )
    # Spark also reads "" as null unless nullValue is a sentinel that never appears in the data.
    null_sentinel = uuid.uuid4().hex
    df = spark.read.options(**_CSV_DIALECT).csv(
        path,
        csv_schema,
        header=header,
        multiLine=True,
        nullValue=null_sentinel,
        mode="FAILFAST",
    )
    return df.withColumns(
        {
            field.name: from_json(as_column(field.name), field.dataType)
            for field in nested
        }
    )
