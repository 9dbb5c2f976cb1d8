"""Turning MLlib vectors into plain columns and rows."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def sparse_entries(vec: Column | str, index_name: str = "index", value_name: str = "value") -> Column:
    """Array of (index, value) structs for the stored entries of a vector.

    Works for sparse and dense vectors alike; use with ``F.inline`` to get one
    row per stored entry without densifying a wide sparse vector.
    """
    v = F.unwrap_udt(F.col(vec) if isinstance(vec, str) else vec)
    dense_idx = F.sequence(F.lit(0), F.size(v["values"]) - 1)
    idx = F.when(v["type"] == 0, v["indices"]).otherwise(
        F.when(F.size(v["values"]) > 0, dense_idx).otherwise(F.array().cast("array<int>"))
    )
    return F.arrays_zip(idx.alias(index_name), v["values"].alias(value_name))


def vector_element(vec: Column | str, i: int) -> Column:
    """One element of a dense vector column, as a double."""
    return vector_to_array(F.col(vec) if isinstance(vec, str) else vec)[i]
