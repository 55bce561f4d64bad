"""Change detection between incoming data and an existing table, so that only changed rows are written."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, when, zeroifnull

from shelfrank.operators.catalogue import TEXT_COLUMNS
from shelfrank.operators.ratings import PAIR_KEY, get_latest_per_pair


def detect_rating_changes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming ratings that are new or supersede their pair's existing rating. Older ones never overwrite it."""
    version = struct("rated_at", "score")
    return _detect_changes(
        get_latest_per_pair(incoming),
        existing,
        PAIR_KEY,
        version,
        wins=version > col("_stored"),
    )


def detect_product_changes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming products that are new or differ in any text column. Both inputs must have one row per product."""
    version = struct(*TEXT_COLUMNS)
    return _detect_changes(
        incoming, existing, ["product_id"], version, wins=version != col("_stored")
    )


def apply_increments(
    increments: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return updated totals for the keys in ``increments``, adding each non-key column to its existing value."""
    value_cols = [column for column in increments.columns if column not in keys]
    return (
        increments.join(
            existing.select(*keys, struct(*value_cols).alias("_stored")),
            list(keys),
            "left",
        )
        .withColumns(
            {
                column: col(column) + zeroifnull(f"_stored.{column}")
                for column in value_cols
            }
        )
        .drop("_stored")
    )


def _detect_changes(
    incoming: DataFrame,
    existing: DataFrame,
    keys: list[str],
    version: Column,
    wins: Column,
) -> DataFrame:
    is_new = isnull("_stored")
    return (
        incoming.join(existing.select(*keys, version.alias("_stored")), keys, "left")
        .where(is_new | wins)
        .withColumn("change_kind", when(is_new, "inserted").otherwise("updated"))
        .drop("_stored")
    )
