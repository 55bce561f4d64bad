"""Column expressions for arrays of (product_id, score) structs. None requires a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    get,
    isnotnull,
    negative,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shelfrank.functions import ColumnOrName
from shelfrank.functions.numbers import is_finite, round_for_ranking


def is_complete(entry: Column) -> Column:
    """Return true if the entry has a non-null product id and a finite score."""
    return isnotnull(entry["product_id"]) & is_finite(entry["score"])


def filter_complete_entries(entries: ColumnOrName) -> Column:
    """Keep only complete entries, preserving their order."""
    return F.filter(entries, is_complete)


def project_entries(entries: ColumnOrName) -> Column:
    """Project each entry to its ``product_id`` and ``score`` fields."""
    return transform(entries, lambda entry: struct(entry["product_id"], entry["score"]))


def deduplicate_by_product(entries: Column) -> Column:
    """Keep the first entry for each product, preserving order. All entries must be complete."""

    def keep_first_occurrences(items: Column) -> Column:
        ids = items["product_id"]
        # Sorting makes duplicates adjacent, which keeps this fast even for catalogue-sized arrays.
        sorted_by_id = sort_array(
            transform(ids, lambda id_, pos: struct(id_.alias("id"), pos.alias("place")))
        )
        first_per_id = _let(
            sorted_by_id,
            lambda arr: F.filter(
                arr, lambda e, i: ~e["id"].eqNullSafe(get(arr, i - 1)["id"])
            ),
        )
        deduplicated = transform(
            sort_array(first_per_id["place"]), lambda pos: get(items, pos)
        )
        return when(size(array_distinct(ids)) < size(items), deduplicated).otherwise(
            items
        )

    return _let(entries, keep_first_occurrences)


def sort_by_score(
    entries: Column, id_field: str = "product_id", *, round_ties: bool = False
) -> Column:
    """Sort entries by score descending, then id ascending. With ``round_ties``, compare rounded scores."""

    def with_sort_key(entry: Column) -> Column:
        ranking_score = (
            round_for_ranking(entry["score"]) if round_ties else entry["score"]
        )
        return struct(negative(ranking_score), entry[id_field], entry.alias("entry"))

    return sort_array(transform(entries, with_sort_key))["entry"]


def empty_if_null(entries: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(entries, array())


def prevent_recomputation(entries: ColumnOrName) -> Column:
    """Wrap an array in a no-op before exploding it. Spark would recompute a bare column for an inferred size filter."""
    return concat(entries)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), body)[0]
