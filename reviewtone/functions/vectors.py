"""Expressions over MLlib vectors and numeric arrays."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewtone.functions.arrays import constant, total


def stored_values(vector: Column) -> Column:
    """Return all values of a dense vector, or the active values of a sparse vector."""
    return F.unwrap_udt(vector)["values"]


def sparse_cells(vector: Column) -> Column:
    """Return the active entries of a sparse or empty vector as an array of ``(index, value)``."""
    vector_struct = F.unwrap_udt(vector)
    indices = F.coalesce(vector_struct["indices"], F.array())
    return F.arrays_zip(indices.alias("index"), vector_struct["values"].alias("value"))


def dot(values: Column, weights: Sequence[float]) -> Column:
    """Compute the dot product of an array column and constant weights in double precision."""
    weights_col = constant(list(weights), "array<double>")
    return total(F.zip_with(values, weights_col, lambda value, weight: value * weight))
