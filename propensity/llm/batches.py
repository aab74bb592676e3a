"""Run NumPy code over a text column in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from propensity.functions.names import as_column
from propensity.session import ship_library

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2**20
# Fixed per-row overhead, so that a slice of empty strings is also bounded.
_ROW_BYTES = 128


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split `texts` into slices of about `size` bytes, always at row boundaries."""
    row_sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    _, starts = np.unique((np.cumsum(row_sizes) - row_sizes) // size, return_index=True)
    for start, stop in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:stop]


def iter_text_slices(batches: Batches, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield the first column of a task's batches, split with `slice_by_bytes`."""
    for batch in batches:
        yield from slice_by_bytes(batch.column(0), size)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library to the executors and apply `func` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def make_text_udf(
    func: Callable[[pa.Array], Sequence], schema_ddl: str, size: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that maps a text column to a struct with the fields in `schema_ddl`.

    `func` takes a slice of texts and returns one array per field. Only the text column is
    serialized to Python; the other columns stay in the JVM.
    """
    ship_library(SparkSession.active())
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_schema(schema))

    def compute_slice(texts: pa.Array) -> pa.StructArray:
        columns = zip(func(texts), arrow_fields, strict=True)
        arrays = [pa.array(column, field.type) for column, field in columns]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def compute_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            compute_slice(text_slice) for text_slice in slice_by_bytes(texts, size)
        ]
        return pa.chunked_array(chunks, pa.struct(arrow_fields)).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    udf = arrow_udf(compute_batch, schema).asNondeterministic()
    return lambda text: udf(as_column(text).cast("string"))
