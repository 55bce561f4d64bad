"""Record layouts for the delimited text formats, and their shared parser."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from shelfrank.functions import text


@dataclass(frozen=True)
class FieldType:
    """A field's parser and the rejection reason to report if it fails. Text fields are never rejected."""

    read: Callable[[Column], Column]
    reason: str | None = None


ID = FieldType(text.to_id, "bad_id")
PADDED_ID = FieldType(lambda token: text.to_id(text.trimmed(token)), "bad_id")
SCORE = FieldType(text.to_score, "bad_score")
SECONDS = FieldType(text.to_seconds, "bad_seconds")
TEXT = FieldType(text.trimmed)


@dataclass(frozen=True)
class Field:
    """A column parsed from the token at the 1-based position ``number``."""

    name: str
    number: int
    kind: FieldType


@dataclass(frozen=True)
class RecordLayout:
    """A delimited format without quoting. Tokens that aren't mapped to a field are ignored."""

    source: str
    separator: str
    fields: tuple[Field, ...]
    holds_secrets: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    def parse(self, df: DataFrame, input_col: str = "raw_line") -> DataFrame:
        """Add the typed columns, plus ``reason`` and ``field_number``, which are null for valid records.

        Parsing never raises, so raw lines can't leak into error messages or logs.
        """
        min_fields = max(field.number for field in self.fields)
        typed_cols = [
            field.kind.read(get("_pieces", field.number - 1)).alias(field.name)
            for field in self.fields
        ]
        has_all_fields = isnotnull(get("_pieces", min_fields - 1)).alias(
            "_has_all_fields"
        )

        has_too_few_fields = ~col("_has_all_fields")
        reason = when(has_too_few_fields, "too_few_fields")
        position = when(has_too_few_fields, None)
        for field in sorted(self.fields, key=lambda field: field.number):
            if field.kind.reason:
                is_invalid = isnull(field.name)
                reason = reason.when(is_invalid, field.kind.reason)
                position = position.when(is_invalid, field.number)

        return (
            df.withColumn(
                "_pieces", text.split_fields(input_col, self.separator, min_fields + 1)
            )
            # The generator blocks predicate pushdown. Without it, each filter would parse the line again.
            .select("*", inline(array(struct(*typed_cols, has_all_fields))))
            .withColumns({"reason": reason, "field_number": position})
            .drop("_pieces", "_has_all_fields")
        )

    def rows(self, lines_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return the valid records, with ``passthrough_cols`` followed by the typed columns."""
        return (
            self.parse(lines_df)
            .where(isnull("reason"))
            .select(*passthrough_cols, *self.columns)
        )

    def rejects(self, lines_df: DataFrame) -> DataFrame:
        """Return malformed lines with their rejection reasons. The raw line is redacted if it contains secrets."""
        raw_line_col = (
            lit(None).cast("string").alias("raw_line")
            if self.holds_secrets
            else "raw_line"
        )
        return (
            self.parse(lines_df)
            .where(isnotnull("reason"))
            .select(
                lit(self.source).alias("source_table"),
                "line_id",
                "reason",
                "field_number",
                raw_line_col,
            )
        )


# Record layouts for the shop's delivered files, messages and cache entries.
_RATING_FIELDS = (
    Field("user_id", 1, ID),
    Field("product_id", 2, ID),
    Field("score", 3, SCORE),
    Field("rated_at", 4, SECONDS),
)
PRODUCT_LINE = RecordLayout(
    "product_lines",
    "^",
    (
        Field("product_id", 1, ID),
        Field("product_name", 2, TEXT),
        Field("image_url", 8, TEXT),
        Field("categories", 4, TEXT),
    ),
)
RATING_LINE = RecordLayout("rating_lines", " ", _RATING_FIELDS)
USER_LINE = RecordLayout(
    "user_lines",
    " ",
    (Field("user_id", 1, ID), Field("username", 2, TEXT), Field("password", 3, TEXT)),
    holds_secrets=True,
)
RATING_MESSAGE = RecordLayout("rating_messages", "|", _RATING_FIELDS)
CACHE_ENTRY = RecordLayout(
    "recent_lists", ":", (Field("product_id", 1, PADDED_ID), Field("score", 2, SCORE))
)
