"""Build Spark ML vectors from columns and unpack them.

Sparse vectors are never densified, so the cost is independent of the vector size.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit, struct, to_json, unwrap_udt
from pyspark.sql.types import StructType

from propensity.functions.names import as_column, let

_SPARSE_VECTOR_TYPE = 0


def sparse_vector(size: int, entries: Column) -> Column:
    """Build a sparse vector from an array of ``(slot, value)`` structs in ascending slot order.

    Entries with a null slot or a zero value are dropped.
    """
    nonzero_entries = F.filter(
        entries, lambda entry: entry["slot"].isNotNull() & (entry["value"] != 0)
    )

    def to_udt_struct(items: Column) -> Column:
        fields = {
            "type": _SPARSE_VECTOR_TYPE,
            "size": size,
            "indices": items["slot"],
            "values": items["value"],
        }
        return struct(*[lit(value).alias(name) for name, value in fields.items()])

    # Spark cannot cast to a vector, but from_json can read one from the UDT's underlying struct.
    wrapped = struct(let(nonzero_entries, to_udt_struct).alias("vector"))
    return from_json(to_json(wrapped), StructType().add("vector", VectorUDT()))[
        "vector"
    ]


def unpack_sparse_vector(vector: Column | str) -> dict[str, Column]:
    """Unpack a `sparse_vector` into ``vector_size``, ``slots`` and ``slot_values`` columns."""
    udt_struct = unwrap_udt(as_column(vector))
    return {
        "vector_size": udt_struct["size"],
        "slots": udt_struct["indices"],
        "slot_values": udt_struct["values"],
    }
