"""Column expressions for numeric validation, rounding and deterministic random values."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    rint,
    shiftrightunsigned,
    sqrt,
    try_divide,
    try_multiply,
    xxhash64,
    zeroifnull,
)

from shelfrank.defaults import TIE_DECIMALS
from shelfrank.functions import ColumnOrName

_MANTISSA_BITS = 53


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite values. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < math.inf


def round_for_ranking(score: ColumnOrName) -> Column:
    """Return a ranking key: the score scaled by ``10**TIE_DECIMALS`` and rounded half up.

    This gives the same ordering as ``round`` without converting every score to a decimal string.
    """
    scaled = try_multiply(score, lit(10.0**TIE_DECIMALS))
    rounded_half_even = rint(scaled)
    return rounded_half_even + (scaled - rounded_half_even == 0.5).cast("int")


def total(value: ColumnOrName) -> Column:
    """Sum the values, returning 0 instead of null for empty input."""
    return zeroifnull(F.sum(value))


def root_mean_square(sum_of_squares: ColumnOrName, count: ColumnOrName) -> Column:
    """Compute the root mean square from a sum of squares and a count. Empty input gives null, not 0.

    A sum of squares derived from other sums can be slightly negative due to floating-point error.
    """
    return sqrt(try_divide(F.abs(sum_of_squares), count))


def uniform(seed: int, *columns: ColumnOrName) -> Column:
    """Hash the seed and column values to a deterministic pseudorandom number in [0, 1)."""
    return (
        shiftrightunsigned(xxhash64(lit(seed), *columns), 64 - _MANTISSA_BITS)
        / 2.0**_MANTISSA_BITS
    )


def isin_ids(column: str, ids: Iterable[int]) -> Column:
    """Build an ``isin`` predicate for integers with a single JVM call rather than one per value."""
    literals = _to_sql_literals(ids)
    return expr(f"`{column}` IN ({literals})") if literals else lit(False)


def long_array_literal(values: Iterable[int]) -> Column:
    """Build a bigint array literal with a single JVM call, where ``lit`` would make one per value."""
    return expr(f"array({_to_sql_literals(values)})")


def _to_sql_literals(values: Iterable[int]) -> str:
    return ", ".join(f"{value:d}L" for value in values)
