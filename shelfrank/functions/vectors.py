"""Column expressions for latent factor vectors."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    lit,
    size,
)
from pyspark.sql.types import DoubleType

from shelfrank.functions import ColumnOrName
from shelfrank.functions.numbers import is_finite


def is_valid_vector(vector: ColumnOrName, rank: int) -> Column:
    """Return true if the vector has exactly ``rank`` elements, all non-null and finite."""
    # When there is no match, array_contains returns null rather than false if the array contains a null.
    has_no_nan_or_null = ~array_contains(vector, lit(math.nan).cast("float"))
    return (
        (size(vector) == rank)
        & has_no_nan_or_null
        & is_finite(array_min(vector))
        & is_finite(array_max(vector))
    )


def is_nonzero(vector: ColumnOrName) -> Column:
    """Return true if the vector has at least one nonzero element."""
    return (array_max(vector) > 0) | (array_min(vector) < 0)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the double-precision dot product of two valid vectors, or null if either is null.

    An Arrow UDF is faster here than ``zip_with``, which Spark interprets element by element.
    """
    return arrow_udf(row_dots, DoubleType())(left, right)


def row_dots(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute row-wise dot products of two Arrow list columns. This is the executor-side implementation of ``dot``."""
    non_null_mask = pc.and_(left.is_valid(), right.is_valid())
    left = left.filter(non_null_mask)
    right = right.filter(non_null_mask)
    terms = np.multiply(left.flatten(), right.flatten(), dtype=np.float64)
    dot_products = np.add.reduceat(
        terms, left.offsets.to_numpy()[:-1] - left.offsets[0].as_py()
    )
    return pc.replace_with_mask(
        pa.nulls(len(non_null_mask), pa.float64()), non_null_mask, dot_products
    )
