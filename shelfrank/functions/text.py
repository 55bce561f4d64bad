"""Column expressions for splitting delimited text and parsing numbers. Invalid numbers become null."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import lit, rtrim, split, trim, when

from shelfrank.functions import ColumnOrName
from shelfrank.functions.numbers import is_finite

# ASCII space and all control characters below it. No-break and ideographic spaces are not trimmed.
_TRIM_CHARS = "".join(map(chr, range(ord(" ") + 1)))

# Accepted numeric formats, which are stricter than a plain cast. The quantifiers
# are possessive so that a very long run of digits is rejected in linear time.
_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
_PADDED_DECIMAL_PATTERN = r"^[\x00-\x20]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[\x00-\x20]*+\z"


def trimmed(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and control characters (U+0000 to U+0020)."""
    return trim(text, lit(_TRIM_CHARS))


def split_fields(text: ColumnOrName, separator: str, limit: int = -1) -> Column:
    """Split the text on each occurrence of ``separator``, dropping trailing empty fields."""
    return split(rtrim(text, lit(separator)), re.escape(separator), limit)


def to_id(text: Column) -> Column:
    """Parse an id as a 64-bit integer."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_seconds(text: Column) -> Column:
    """Parse epoch seconds as a 32-bit integer, which rejects millisecond timestamps."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def to_score(text: Column) -> Column:
    """Parse a score as a finite double, allowing padding and scientific notation."""
    score = text.try_cast("double")
    return when(is_finite(score) & text.rlike(_PADDED_DECIMAL_PATTERN), score)
