"""Entries of MLlib vectors as plain columns.

``unwrap_udt`` shows a vector as it is stored (type, size, indices, values), so the
entries of a sparse vector, explicit zeros included, come out without densifying
it or calling Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_entries(vector: Column | str) -> Column:
    """array<struct<index:int, value:double>> of a vector's stored entries."""
    stored = F.unwrap_udt(vector)
    indices = F.when(
        stored.getField("type") == 1,
        F.sequence(F.lit(0), F.size(stored.getField("values")) - 1),
    ).otherwise(stored.getField("indices"))
    return F.arrays_zip(indices.alias("index"), stored.getField("values").alias("value"))
