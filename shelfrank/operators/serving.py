"""Compact, blend, explain and evaluate the recommendation lists served to users."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    max_by,
    negative,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    zeroifnull,
)

from shelfrank.defaults import GOOD_SCORE, LIST_LENGTH, MIN_SIMILARITY
from shelfrank.functions.entries import (
    filter_complete_entries,
    deduplicate_by_product,
    is_complete,
    empty_if_null,
)
from shelfrank.operators.catalogue import get_listed_product_ids, deduplicate_products
from shelfrank.operators.joins import lookup
from shelfrank.operators.lists import flatten, collect_lists
from shelfrank.operators.neighbors import find_rated_neighbors, filter_similarities
from shelfrank.operators.ranking import add_global_row_number, top_k
from shelfrank.operators.ratings import PAIR_KEY, complete, get_rated_pairs
from shelfrank.operators.statistics import average_scores, order_by_rating_count
from shelfrank.session import truncate_lineage


def current_lists(served: DataFrame) -> DataFrame:
    """Return each user's latest list, even if it is empty, and the number of lists it supersedes."""
    return served.groupBy("user_id").agg(
        F.max("list_id").alias("list_id"),
        max_by("recommends", "list_id").alias("recommends"),
        (count("*") - 1).alias("superseded_lists"),
    )


def get_served_pairs(lists: DataFrame) -> DataFrame:
    """Return the distinct (user_id, product_id) pairs from complete entries. Expects one list per user."""
    product_ids = array_distinct(filter_complete_entries("recommends")["product_id"])
    return lists.select("user_id", explode(product_ids).alias("product_id"))


def audit_served_lists(
    lists: DataFrame, products: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Count each list's usable entries, and its unusable entries by reason.

    An unusable entry is counted once, under the first matching reason: broken, repeated, delisted, rated.
    """
    is_listed = isnotnull("is_listed")
    is_rated = isnotnull("is_rated")
    status_conditions = {
        "delisted": ~is_listed,
        "rated": is_listed & is_rated,
        "usable": is_listed & ~is_rated,
    }
    status_counts = (
        lookup(
            get_served_pairs(lists),
            get_listed_product_ids(products).withColumn("is_listed", lit(True)),
            "product_id",
            "left",
        )
        .join(
            get_rated_pairs(ratings).withColumn("is_rated", lit(True)), PAIR_KEY, "left"
        )
        .groupBy("user_id")
        .agg(
            *(
                count_if(condition).cast("int").alias(f"{status}_entries")
                for status, condition in status_conditions.items()
            )
        )
    )
    product_ids = filter_complete_entries("recommends")["product_id"]
    entry_counts = lists.select(
        "user_id",
        size("recommends").alias("entry_count"),
        (size("recommends") - size(product_ids)).alias("broken_entries"),
        (size(product_ids) - size(array_distinct(product_ids))).alias(
            "repeated_entries"
        ),
    )
    return entry_counts.join(status_counts, "user_id", "left").fillna(0)


def blend_lists(
    online: DataFrame, offline: DataFrame, length: int = LIST_LENGTH
) -> DataFrame:
    """Append each user's offline entries to their online ones, deduplicate by product and truncate to ``length``."""

    def tag_entries(lists: DataFrame, origin: str) -> DataFrame:
        def with_origin(entry: Column) -> Column:
            return struct(
                entry["product_id"], lit(origin).alias("origin"), entry["score"]
            )

        return lists.select(
            "user_id",
            transform(filter_complete_entries("recommends"), with_origin).alias(origin),
        )

    entries = concat(empty_if_null("online"), empty_if_null("offline"))
    return (
        tag_entries(online, "online")
        .join(tag_entries(offline, "offline"), "user_id", "full")
        .where(size(entries) > 0)
        .select(
            "user_id",
            F.slice(deduplicate_by_product(entries), 1, length).alias("recommends"),
        )
    )


def feeds(lists: DataFrame, products: DataFrame, ratings: DataFrame) -> DataFrame:
    """Build deduplicated display lists of catalogue products, enriched with name, image and average score."""
    detail_columns = ["product_name", "image_url", "avg_score"]
    product_details = (
        deduplicate_products(products)
        .join(average_scores(ratings), "product_id", "left")
        .select("product_id", *detail_columns)
    )
    entries = flatten(
        lists.select(
            "user_id",
            deduplicate_by_product(filter_complete_entries("recommends")).alias(
                "recommends"
            ),
        )
    )
    return collect_lists(
        lookup(entries, product_details, "product_id"),
        ["user_id"],
        ["list_rank"],
        ["product_id", "score", *detail_columns],
    )


def find_cold_start_users(users: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return the distinct users that have no vector in the model."""
    return lookup(users.select("user_id"), vectors, "user_id", "left_anti").distinct()


def recommend_popular_products(
    users: DataFrame, ratings: DataFrame, products: DataFrame, length: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the most rated catalogue products that each user hasn't rated. ``users`` must be distinct.

    A user who has rated n products only needs the top ``length + n`` products by popularity as
    candidates, so the cost scales with users plus ratings rather than with users times products.
    """
    users = truncate_lineage(users)
    ranked_products = add_global_row_number(
        average_scores(ratings).join(get_listed_product_ids(products), "product_id"),
        order_by_rating_count(),
        "place",
    )
    rated_pairs = lookup(
        get_rated_pairs(lookup(ratings, users, "user_id", "left_semi")),
        ranked_products,
        "product_id",
    )
    unrated_candidates = (
        users.join(rated_pairs.groupBy("user_id").count(), "user_id", "left")
        .select(
            "user_id",
            explode(sequence(lit(1), zeroifnull("count") + length)).alias("place"),
        )
        .join(rated_pairs, ["user_id", "place"], "left_anti")
    )
    return lookup(
        top_k(unrated_candidates, ["user_id"], ["place"], length),
        ranked_products,
        "place",
    ).select("user_id", "list_rank", "product_id", "rating_count", "avg_score")


def explain_recommendations(
    lists: DataFrame,
    neighbor_lists: DataFrame,
    ratings: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    good_score: float = GOOD_SCORE,
) -> DataFrame:
    """For each recommendation, return the most similar product the user liked and the number of liked neighbours."""
    served_pairs = get_served_pairs(lists)
    liked_pairs = get_rated_pairs(complete(ratings).where(col("score") > good_score))
    nearest_neighbor = F.min(struct(negative("similarity"), "similar_id", "similarity"))
    explanations = (
        find_rated_neighbors(
            served_pairs,
            liked_pairs,
            filter_similarities(neighbor_lists, min_similarity),
        )
        .groupBy(PAIR_KEY)
        .agg(
            nearest_neighbor["similar_id"].alias("reason_id"),
            nearest_neighbor["similarity"].alias("similarity"),
            count("*").alias("reason_count"),
        )
    )
    return served_pairs.join(explanations, PAIR_KEY, "left").fillna({"reason_count": 0})


def compute_hit_rate_by_rank(
    lists: DataFrame, later_ratings: DataFrame, good_score: float = GOOD_SCORE
) -> DataFrame:
    """Compute how often the product at each rank was later rated and liked, among users with any later rating."""
    best_scores = later_ratings.groupBy(PAIR_KEY).agg(
        F.max("score").alias("best_score")
    )
    return (
        flatten(
            lists.join(
                later_ratings.select("user_id").distinct(), "user_id", "left_semi"
            )
        )
        .where(is_complete(struct("product_id", "score")))
        .join(best_scores, PAIR_KEY, "left")
        .groupBy("list_rank")
        .agg(
            count("*").alias("shown_count"),
            count("best_score").alias("rated_count"),
            count_if(col("best_score") > good_score).alias("liked_count"),
        )
        .withColumn("hit_rate", try_divide("rated_count", "shown_count"))
    )


def compute_exposure(
    lists: DataFrame, products: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Rank listed or recommended products by how many users see them, with the cumulative share of impressions."""
    user_counts = (
        get_served_pairs(lists)
        .groupBy("product_id")
        .agg(count("*").alias("user_count"))
    )
    counts = (
        get_listed_product_ids(products)
        .withColumn("in_catalog", lit(True))
        .join(user_counts, "product_id", "full")
        .join(average_scores(ratings).drop("avg_score"), "product_id", "left")
        .fillna({"in_catalog": False, "user_count": 0, "rating_count": 0})
    )
    ranked = add_global_row_number(
        counts,
        [desc("user_count"), "product_id"],
        "exposure_rank",
        running_sum_of="user_count",
    )
    cumulative_share = try_divide("running_sum", "total_sum").alias("cumulative_share")
    return ranked.select(*counts.columns, "exposure_rank", cumulative_share)
