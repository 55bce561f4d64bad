"""Convert between nested (one row per list) and exploded (one row per entry) layouts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    zeroifnull,
)

from shelfrank.functions import ColumnOrName
from shelfrank.functions.entries import (
    prevent_recomputation,
    empty_if_null,
    project_entries,
)


def flatten(
    lists: DataFrame,
    column: str = "recommends",
    *,
    keep_empty: bool = False,
    **aliases: str
) -> DataFrame:
    """Explode lists to one row per entry, with the parent columns, a 1-based ``list_rank`` and the entry's fields.

    With ``keep_empty``, an empty list produces one row with rank 0 and null fields. Additional keyword
    arguments rename fields, as in ``product_id="similar_id"``.
    """
    parent_cols = [name for name in lists.columns if name != column]
    fields = [
        aliases.get(name, name)
        for name in lists.schema[column].dataType.elementType.names
    ]
    explode = posexplode_outer if keep_empty else posexplode
    return (
        lists.select(
            *parent_cols,
            explode(prevent_recomputation(column)).alias("_place", "_entry")
        )
        .select(*parent_cols, zeroifnull(col("_place") + 1), "_entry.*")
        .toDF(*parent_cols, "list_rank", *fields)
    )


def collect_lists(
    entries: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    fields: Sequence[ColumnOrName],
    parents: DataFrame | None = None,
) -> DataFrame:
    """Group by ``keys`` and collect ``fields`` into a ``recommends`` array, sorted ascending by ``order_by``.

    Rows of ``parents`` with no entries get an empty list. Each list is held as a single value, so the
    caller must bound its length, either with a top-k or by deriving it from a stored list.
    """
    sortable = struct(*order_by, struct(*fields).alias("entry"))
    lists = entries.groupBy(*keys).agg(
        sort_array(collect_list(sortable))["entry"].alias("recommends")
    )
    if parents is None:
        return lists
    return (
        parents.select(*keys)
        .join(lists, list(keys), "left")
        .withColumn("recommends", empty_if_null("recommends"))
    )


def drop_extra_entry_fields(lists: DataFrame) -> DataFrame:
    """Keep only the (product_id, score) fields of each list entry."""
    return lists.withColumn("recommends", project_entries("recommends"))
