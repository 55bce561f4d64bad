"""Query, audit and repair the stored lists of similar products.

Stored lists are unvalidated. A *clean* list has one complete entry per product, sorted by descending score.
The offline job writes clean lists, and ``clean_lists`` normalises any others to that form.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_remove,
    col,
    explode,
    first,
    inline,
    lit,
    max_by,
    negative,
    posexplode,
    reverse,
    size,
    sort_array,
    stack,
    try_divide,
    zeroifnull,
)

from shelfrank.defaults import LIST_LENGTH, MIN_SIMILARITY
from shelfrank.functions.entries import (
    sort_by_score,
    filter_complete_entries,
    prevent_recomputation,
    deduplicate_by_product,
    empty_if_null,
)
from shelfrank.operators.catalogue import get_listed_product_ids
from shelfrank.operators.joins import lookup
from shelfrank.operators.lists import collect_lists
from shelfrank.operators.ranking import add_rolling_aggregate
from shelfrank.operators.ratings import PAIR_KEY, complete
from shelfrank.operators.statistics import totals

LINK_KEY = ["product_id", "similar_id"]


def clean_lists(raw_lists: DataFrame) -> DataFrame:
    """Deduplicate each list, keeping the last complete entry per product, and sort by descending score."""
    deduplicated = deduplicate_by_product(
        reverse(filter_complete_entries("recommends"))
    )
    return raw_lists.select(
        "product_id", sort_by_score(deduplicated).alias("recommends")
    )


def explode_similarities(lists: DataFrame) -> DataFrame:
    """Explode clean lists into one (product_id, similar_id, similarity) row per entry."""
    return lists.select(
        "product_id",
        inline(prevent_recomputation("recommends")).alias("similar_id", "similarity"),
    )


def filter_similarities(
    lists: DataFrame, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Return the similarities strictly above ``threshold``, excluding self-links."""
    return explode_similarities(lists).where(
        (col("similarity") > threshold) & (col("similar_id") != col("product_id"))
    )


def get_transition_similarities(ratings: DataFrame, lists: DataFrame) -> DataFrame:
    """Count transitions between products that a user rated consecutively, and add their similarity (0 if missing)."""
    events = complete(ratings).drop("score")
    return (
        add_rolling_aggregate(
            events,
            "user_id",
            ["rated_at", "product_id"],
            first("product_id"),
            1,
            "previous_id",
        )
        .where(col("previous_id") != col("product_id"))
        .groupBy("previous_id", "product_id")
        .count()
        .toDF(*LINK_KEY, "step_count")
        .join(explode_similarities(lists), LINK_KEY, "left")
        .fillna({"similarity": 0.0})
        .withColumnRenamed("similar_id", "next_product_id")
    )


def find_rated_neighbors(
    pairs: DataFrame, history: DataFrame, links: DataFrame
) -> DataFrame:
    """For each (user_id, product_id) in ``pairs``, find the product's neighbours that the user has rated.

    ``pairs`` and ``history`` have one row per user and product, and ``links`` holds the similarities.
    The result has the columns of all three, with the rated product as ``similar_id``.

    Always joining on the product's list first would be quadratic for a hot product, as would the user's
    history for a hot user. So each pair joins the shorter of the two first and then probes the other.
    """
    history = history.withColumnRenamed("product_id", "similar_id")
    history_sizes = history.groupBy("user_id").agg(F.count("*").alias("_history_size"))
    list_sizes = links.groupBy("product_id").agg(F.count("*").alias("_list_size"))
    with_sizes = lookup(
        lookup(pairs, history_sizes, "user_id"), list_sizes, "product_id"
    )
    history_is_shorter = col("_history_size") <= col("_list_size")
    via_history = lookup(
        lookup(with_sizes.where(history_is_shorter), history, "user_id"),
        links,
        LINK_KEY,
    )
    via_list = lookup(
        lookup(with_sizes.where(~history_is_shorter), links, "product_id"),
        history,
        ["user_id", "similar_id"],
    )
    return via_history.unionByName(via_list).drop("_history_size", "_list_size")


def predict_from_neighbors(
    events: DataFrame,
    ratings: DataFrame,
    lists: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Add ``support_count`` and ``prediction``, the similarity-weighted mean of the user's ratings of neighbours."""
    history = totals(complete(ratings), *PAIR_KEY)
    weight = col("similarity")
    predictions = (
        find_rated_neighbors(
            events.select(PAIR_KEY).distinct(),
            history,
            filter_similarities(lists, min_similarity),
        )
        .groupBy(PAIR_KEY)
        .agg(
            F.sum("rating_count").alias("support_count"),
            (
                F.sum(weight * col("score_sum")) / F.sum(weight * col("rating_count"))
            ).alias("prediction"),
        )
    )
    return lookup(events, predictions, PAIR_KEY, "left").select(
        *events.columns,
        zeroifnull("support_count").alias("support_count"),
        "prediction"
    )


def audit_neighbor_lists(
    raw_lists: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Count each list's incomplete, self-link, low-similarity, duplicate and asymmetric entries; check sort order."""
    lists = raw_lists.withColumn("kept", filter_complete_entries("recommends"))
    neighbor_ids = array_distinct("kept.product_id")
    links = lists.select("product_id", explode(neighbor_ids).alias("similar_id"))
    asymmetric_counts = (
        links.join(links.toDF(*reversed(LINK_KEY)), LINK_KEY, "left_anti")
        .groupBy("product_id")
        .count()
    )
    counts = {
        "entry_count": size("recommends"),
        "broken_entries": size("recommends") - size("kept"),
        "self_entries": size("kept")
        - size(array_remove("kept.product_id", col("product_id"))),
        "weak_entries": size(
            F.filter("kept.score", lambda score: score <= min_similarity)
        ),
        "repeated_entries": size("kept") - size(neighbor_ids),
    }
    is_sorted = col("kept.score") == sort_array("kept.score", asc=False)
    return (
        lists.withColumns(
            {name: count.cast("bigint") for name, count in counts.items()}
            | {"is_sorted": is_sorted}
        )
        .join(asymmetric_counts, "product_id", "left")
        .select(
            "product_id", *counts, zeroifnull("count").alias("one_sided"), "is_sorted"
        )
    )


def remove_delisted(raw_lists: DataFrame, products: DataFrame) -> DataFrame:
    """Drop the lists and entries of delisted products, and any incomplete entries, preserving entry order."""
    listed_ids = get_listed_product_ids(products)
    active_lists = raw_lists.join(listed_ids, "product_id", "left_semi")
    entries = active_lists.select(
        "product_id",
        posexplode(filter_complete_entries("recommends")).alias("place", "entry"),
    )
    entries = entries.withColumn("similar_id", col("entry.product_id"))
    active_entries = lookup(
        entries, listed_ids.toDF("similar_id"), "similar_id", "left_semi"
    )
    return collect_lists(
        active_entries,
        ["product_id"],
        ["place"],
        ["entry.product_id", "entry.score"],
        active_lists,
    )


def upsert_links(lists: DataFrame, links: DataFrame) -> DataFrame:
    """Upsert ``links`` into clean lists in both directions and return each affected list in full.

    An upserted entry replaces any existing entry for the same product, and has ``is_added`` set.
    """
    both_directions = stack(lit(2), *LINK_KEY, *reversed(LINK_KEY)).alias(*LINK_KEY)
    upserts = links.select(both_directions, "similarity", lit(True).alias("is_added"))
    affected_lists = lists.join(
        upserts.select("product_id").distinct(), "product_id", "left_semi"
    )
    entries = (
        upserts.union(
            explode_similarities(affected_lists).withColumn("is_added", lit(False))
        )
        .groupBy(LINK_KEY)
        .agg(
            max_by("similarity", "is_added").alias("score"),
            F.max("is_added").alias("is_added"),
        )
    )
    fields = [col("similar_id").alias("product_id"), "score", "is_added"]
    return collect_lists(
        entries, ["product_id"], [negative("score"), "similar_id"], fields
    )


def compute_drift(
    old_lists: DataFrame,
    new_lists: DataFrame,
    length: int = LIST_LENGTH,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Compute the Jaccard overlap of each product's nearest neighbours between two tables of clean lists."""
    neighbors = F.filter(
        "recommends",
        lambda e: (e["score"] > min_similarity)
        & (e["product_id"] != col("product_id")),
    )
    nearest_ids = F.slice(neighbors, 1, length)["product_id"]
    union_count = col("old_count") + col("new_count") - col("shared_count")
    return (
        old_lists.select("product_id", nearest_ids.alias("old"))
        .join(
            new_lists.select("product_id", nearest_ids.alias("new")),
            "product_id",
            "full",
        )
        .withColumns({"old": empty_if_null("old"), "new": empty_if_null("new")})
        .select(
            "product_id",
            size("old").alias("old_count"),
            size("new").alias("new_count"),
            size(array_intersect("old", "new")).alias("shared_count"),
        )
        .withColumn("jaccard", try_divide("shared_count", union_count))
    )
