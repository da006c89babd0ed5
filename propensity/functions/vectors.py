"""Sparse indicators in the two forms that models take, built without leaving the JVM."""

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    concat,
    from_json,
    lit,
    size,
    struct,
    to_json,
    transform,
    zeroifnull,
)
from pyspark.sql.types import StructType

# The tag by which MLlib's stored vectors say that they are sparse.
_SPARSE_VECTOR_TYPE = 0


def one_hot(place: Column, width: int) -> Column:
    """An array of ``width`` zeros with a 1 at a place counted from 1, or none if that is null."""
    # It is a window onto a constant strip with a single 1.
    zeros = array_repeat(lit(0), width)
    strip = concat(zeros, array(lit(1)), zeros)
    return F.slice(strip, width + 2 - zeroifnull(place.cast("int")), width)


def sparse_vector(
    numbers: Sequence[Column], level_nos: Column, n_levels: int
) -> Column:
    """An MLlib vector of some finite numbers, followed by the indicators of ``n_levels`` levels."""
    leading = array(*map(lit, range(len(numbers)))).cast("array<int>")
    held = transform(level_nos, lambda level_no: level_no + (len(numbers) - 1))
    ones = array_repeat(lit(1.0), size(level_nos))
    parts = struct(
        lit(_SPARSE_VECTOR_TYPE).alias("type"),
        lit(len(numbers) + n_levels).alias("size"),
        concat(leading, held).alias("indices"),
        concat(array(*numbers).cast("array<double>"), ones).alias("values"),
    )
    # No cast leads to the vector type, but the JSON reader builds it, and keeps doubles exact.
    text = to_json(struct(parts.alias("vector")))
    return from_json(text, StructType().add("vector", VectorUDT()))["vector"]
