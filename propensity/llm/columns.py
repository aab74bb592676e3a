"""Column expressions and small DataFrame steps that several operators share. All are native."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_count, translate, xxhash64

from propensity.functions.names import as_column
from propensity.operators.joins import broadcast_if_small

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    return coalesce(as_column(text).cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column | str) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")


def make_temp_column_name() -> str:
    """A name for a helper column that clashes with none of the caller's."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, replacing columns of the same names."""
    name = make_temp_column_name()
    packed = df.withColumn(name, struct)
    fields = packed.schema[name].dataType.names
    return packed.withColumns({field: col(name)[field] for field in fields}).drop(name)


def document_key(id_column: str, text: str) -> Column:
    """What tells documents apart even where ids are null or repeated: the id and a text hash."""
    return F.struct(
        as_column(id_column).alias("id"), xxhash64(text_or_empty(text)).alias("hash")
    )


def join_document_results(
    docs: DataFrame, key: Column, findings: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `findings`, a stored table with one row per ``key``, to the rows of `docs`.

    While the findings are few enough to broadcast, the documents are not shuffled.
    """
    name = make_temp_column_name()
    keyed = docs.withColumn(name, key).drop(*findings.drop("key").columns)
    lookup = broadcast_if_small(findings).withColumnRenamed("key", name)
    return keyed.join(lookup, name, how).drop(name)
