"""Join windows while avoiding join fan-out on passages shared by many benchmark items.

Benchmarks are repetitive: thousands of items may start with the same instruction or use the same template.
Items whose frequent windows have the same layout form a *cluster* (``family``), and those windows align
identically for every member. They are therefore joined once, under the cluster's *representative*
(``stand_in``). For an individual member, they are looked up only in documents that match one of its other windows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    broadcast,
    col,
    collect_list,
    count,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfrank.llm.tables import ROW_KEY, stored
from shelfrank.operators.joins import lookup

# Broadcast up to this many item windows (about 50 MB); above that, use a shuffle join.
MAX_BROADCAST_WINDOWS = 250_000

_WINDOW = ["window", "is_template", "width"]


def join_windows(
    doc_windows: DataFrame,
    item_windows: DataFrame,
    n_item_windows: int,
    max_sharing: int,
) -> DataFrame:
    """Join document windows to equal item windows, adding the ``item`` struct and the ``stands_in`` flag.

    A window is frequent if it occurs more than ``max_sharing`` times across items. ``family_size`` is
    the number of items a joined row represents, which is 1 unless ``stands_in`` is set.
    """

    def join_items(df: DataFrame, items: DataFrame, on: list[str]) -> DataFrame:
        return df.join(
            broadcast(items) if n_item_windows <= MAX_BROADCAST_WINDOWS else items, on
        )

    items = _nest_item_columns(item_windows)
    frequent_windows = _find_frequent_windows(item_windows, max_sharing)
    if frequent_windows.isEmpty():
        return join_items(doc_windows, items, _WINDOW)

    rare, shared = (
        stored(lookup(items, frequent_windows, _WINDOW, how))
        for how in ("left_anti", "left_semi")
    )
    representatives = stored(
        _cluster_items(shared).where(col("member") == col("stand_in"))
    )
    cluster_sizes = representatives.select("member", "family_size")
    representative_windows = (
        shared.drop("family_size")
        .join(cluster_sizes, "member")
        .withColumn("stands_in", lit(True))
    )

    doc_windows = stored(doc_windows.withColumn("document", struct(*ROW_KEY)))
    rare_hits = join_items(doc_windows, rare, _WINDOW)
    candidate_windows = join_items(
        rare_hits.select("document", "member").distinct(), shared, ["member"]
    )
    # Force a sort-merge join: both sides grow with the corpus, so broadcasting on a size estimate is unsafe.
    shared_hits = doc_windows.hint("merge").join(
        candidate_windows, ["document", *_WINDOW]
    )
    return rare_hits.unionByName(shared_hits).unionByName(
        join_items(doc_windows, representative_windows, _WINDOW)
    )


def get_cluster_members(item_windows: DataFrame, max_sharing: int) -> DataFrame:
    """Return ``item_id`` and its representative, ``stand_in_id``, for each item with frequent windows."""
    shared = lookup(
        _nest_item_columns(item_windows),
        _find_frequent_windows(item_windows, max_sharing),
        _WINDOW,
        "left_semi",
    )
    return (
        _cluster_items(shared)
        .select("member.doc_id", "stand_in.doc_id")
        .toDF("item_id", "stand_in_id")
    )


def _nest_item_columns(item_windows: DataFrame) -> DataFrame:
    # Wrap the join key in a struct so that null IDs compare equal.
    member = struct(*ROW_KEY).alias("member")
    cluster_defaults = lit(False).alias("stands_in"), lit(1).cast("bigint").alias(
        "family_size"
    )
    return item_windows.select(
        *_WINDOW, member, struct("*").alias("item"), *cluster_defaults
    )


def _find_frequent_windows(item_windows: DataFrame, max_sharing: int) -> DataFrame:
    return (
        item_windows.groupBy(_WINDOW)
        .count()
        .where(col("count") > max_sharing)
        .drop("count")
    )


def _cluster_items(shared: DataFrame) -> DataFrame:
    """Cluster items by window layout, returning each ``member`` with its ``stand_in`` and ``family_size``.

    The representative is the shortest item, for which the shared windows give the highest coverage.
    """
    # Only template alignments can be inconsistent, so positions matter only for template windows.
    position = when(col("is_template"), col("item.place"))
    window = struct(
        "item.first_word",
        "item.last_word",
        position.alias("place"),
        *_WINDOW,
        "item.slots",
    )
    members = shared.groupBy("member", col("item.n_words")).agg(
        sort_array(collect_list(window)).alias("windows"),
        F.min("item.first_word").alias("first_word"),
        F.min(position).alias("first_place"),
    )
    members = stored(
        members.select("member", "n_words", _layout_hash().alias("family"))
    )
    shortest = F.min(struct("n_words", "member"))["member"]
    clusters = members.groupBy("family").agg(
        shortest.alias("stand_in"), count("*").alias("family_size")
    )
    return lookup(members, clusters, "family").select(
        "member", "stand_in", "family_size"
    )


def _layout_hash() -> Column:
    """Hash an item's ``windows``, their relative offsets and their slot equality pattern, ignoring slot values."""

    def hash_window(window: Column) -> Column:
        word_offsets = (
            window[field] - col("first_word") for field in ("first_word", "last_word")
        )
        return xxhash64(
            *(window[key] for key in _WINDOW),
            *word_offsets,
            window["place"] - col("first_place"),
        )

    slots = flatten("windows.slots")
    slot_pattern = transform(
        array(array_distinct(slots)),
        lambda values: transform(slots, lambda slot: array_position(values, slot)),
    )
    return xxhash64(transform("windows", hash_window), slot_pattern)
