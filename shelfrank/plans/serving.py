"""Queries for the recommendation lists served to users."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank import schemas
from shelfrank.operators import serving
from shelfrank.operators.factorization.model import filter_valid_vectors
from shelfrank.operators.lists import flatten
from shelfrank.operators.neighbors import clean_lists
from shelfrank.operators.search import exact
from shelfrank.sources.inputs import Inputs
from shelfrank.sources.layouts import USER_LINE
from shelfrank.sources.tables import Warehouse


def compact_served_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the served lists, storing only the latest list for each user.

    Returns one row per entry of each retained list, unmodified. An empty list yields a row with rank 0.
    """
    _, current_lists_df = _load_inputs_and_lists(spark, folder)
    return flatten(
        Warehouse.scratch(spark).store(schemas.COMPACTED_LISTS, current_lists_df),
        keep_empty=True,
    ).select(
        "user_id", "list_rank", "list_id", "product_id", "score", "superseded_lists"
    )


def served_list_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the current lists for delisted, already rated or invalid entries.

    Returns one row per user. A list is refreshed only when its user submits a rating, so lists with few
    usable entries need a backfill.
    """
    inputs, current_lists_df = _load_inputs_and_lists(spark, folder)
    return serving.audit_served_lists(current_lists_df, inputs.products, inputs.ratings)


def cold_start_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend popular products to registered users who are missing from the saved model.

    Returns up to 20 rows per cold-start user: the most rated catalogue products they have not yet rated.
    """
    inputs = Inputs(spark, folder)
    cold_start_users_df = serving.find_cold_start_users(
        USER_LINE.rows(inputs.user_lines), filter_valid_vectors(inputs.user_factors)
    )
    return serving.recommend_popular_products(
        cold_start_users_df, inputs.ratings, inputs.products
    )


def blended_user_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Store one list per user, with online recommendations first and offline predictions filling the rest.

    Returns up to 20 rows per user, each tagged with its origin. Online lists are fresh but often short or empty.
    """
    inputs, current_lists_df = _load_inputs_and_lists(spark, folder)
    offline_df = exact.top_predictions(
        filter_valid_vectors(inputs.user_factors),
        filter_valid_vectors(inputs.product_factors),
    )
    return flatten(
        Warehouse.scratch(spark).store(
            schemas.BLENDED_LISTS, serving.blend_lists(current_lists_df, offline_df)
        )
    )


def recommendation_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Store each user's current list as a denormalized feed, excluding delisted products.

    Returns one row per entry with the product's name, image and average score, so rendering a page takes
    a single lookup.
    """
    inputs, current_lists_df = _load_inputs_and_lists(spark, folder)
    feeds_df = serving.feeds(current_lists_df, inputs.products, inputs.ratings)
    return flatten(Warehouse.scratch(spark).store(schemas.FEEDS, feeds_df))


def recommendation_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Explain each current recommendation with the most similar product that the user liked.

    Returns one row per user and recommended product, for captions such as 'because you liked ...'. The
    reason is null if no liked product qualifies.
    """
    inputs, current_lists_df = _load_inputs_and_lists(spark, folder)
    return serving.explain_recommendations(
        current_lists_df, clean_lists(inputs.product_neighbors), inputs.ratings
    )


def served_list_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hit rate by list rank: the share of served recommendations that users went on to rate.

    Returns one row per rank, counting only users with at least one streamed rating. Useful for choosing
    the list length.
    """
    inputs, current_lists_df = _load_inputs_and_lists(spark, folder)
    return serving.compute_hit_rate_by_rank(current_lists_df, inputs.streamed_ratings)


def recommendation_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Count the users each product is recommended to, alongside its rating count.

    Returns one row per product in the catalogue or in a list, ranked by descending exposure. The
    cumulative share shows how concentrated exposure is among the top products.
    """
    inputs, current_lists_df = _load_inputs_and_lists(spark, folder)
    return serving.compute_exposure(current_lists_df, inputs.products, inputs.ratings)


def _load_inputs_and_lists(
    spark: SparkSession, folder: str
) -> tuple[Inputs, DataFrame]:
    inputs = Inputs(spark, folder)
    return inputs, serving.current_lists(inputs.served_lists)
