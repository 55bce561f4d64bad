"""Extract candidate credentials and their surrounding context. The patterns are deliberately broad."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    coalesce,
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

# Maps each candidate shape to its (prefix pattern, value pattern).
_PATTERNS_BY_SHAPE = {
    "private_key": (
        "",
        r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY[A-Z ]{0,8}-----(?:[^-]++|-(?!----))*+-----END [A-Z ]{1,48}-----",
    ),
    "url_password": (r"://[^\s:/@]{0,64}+:", r"[^\s/@]{4,}+(?=@)"),
    "quoted_value": (r"""[:=][ \t]{0,4}+["']""", r"""[^\s"']{8,}+(?=["'])"""),
    "assigned_value": (
        r"[:=](?!//)[ \t]{0,4}+",
        r"""[\w+/@#$%!*~^-][\w+/@#$%!*~^.-]{7,}+(?!://)(?:={1,2}+(?![\w"']))?""",
    ),
    "bare_token": (
        "",
        r"""(?<![\w+/-])[\w+/-]{20,}+(?:\.[\w-]{8,}+){0,2}+(?:={1,2}+(?![\w"']))?""",
    ),
}
_CANDIDATE_PATTERN = "|".join(
    prefix + value for prefix, value in _PATTERNS_BY_SHAPE.values()
)
_PREFIX_PATTERN = (
    "^(?:"
    + "|".join(prefix for prefix, _ in _PATTERNS_BY_SHAPE.values() if prefix)
    + ")"
)

# Number of context characters to keep on each side of a candidate.
_CONTEXT_CHARS = 48


def matches(text: Column) -> Column:
    """Extract all candidate matches from the text, including their prefixes."""
    return regexp_extract_all(text, lit(_CANDIDATE_PATTERN), 0)


def split_around_matches(text: Column, raw_matches: Column) -> Column:
    """Return the text segments before, between and after ``raw_matches``."""
    return when(size(raw_matches) > 0, split(text, _CANDIDATE_PATTERN)).otherwise(
        array(text)
    )


def candidates(raw_matches: Column, gaps: Column) -> Column:
    """Build a struct per match with its ``value``, ``shape``, ``before`` and ``after`` context, and ``skipped``.

    ``skipped`` holds all the text since the previous value, so the document can be reconstructed.
    """
    match_contexts = arrays_zip(
        raw_matches.alias("match"),
        gaps.alias("gap"),
        array_prepend(raw_matches, "").alias("previous"),
        F.slice(gaps, 2, size(raw_matches)).alias("next_gap"),
    )
    return transform(F.slice(match_contexts, 1, size(raw_matches)), _build_candidate)


def _build_candidate(near: Column) -> Column:
    prefix = regexp_extract(near["match"], _PREFIX_PATTERN, 0)
    shapes = [
        when(prefix.rlike(f"^{pattern}$"), shape)
        for shape, (pattern, _) in _PATTERNS_BY_SHAPE.items()
        if pattern
    ]
    unprefixed_shape = when(
        near["match"].startswith("-----BEGIN "), "private_key"
    ).otherwise("bare_token")
    before = concat(
        right(near.previous, lit(_CONTEXT_CHARS)),
        right(near.gap, lit(_CONTEXT_CHARS)),
        prefix,
    )
    return struct(
        substr(near["match"], length(prefix) + 1).alias("value"),
        coalesce(*shapes, unprefixed_shape).alias("shape"),
        right(before, lit(_CONTEXT_CHARS)).alias("before"),
        left(near.next_gap, lit(_CONTEXT_CHARS)).alias("after"),
        concat(near.gap, prefix).alias("skipped"),
    )
