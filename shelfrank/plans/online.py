"""Batch queries that run online scoring, or one of its steps, on stored data."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank import schemas
from shelfrank.jobs import maintenance
from shelfrank.operators import online
from shelfrank.operators.factorization.model import filter_valid_vectors
from shelfrank.operators.lists import flatten
from shelfrank.operators.neighbors import clean_lists, predict_from_neighbors
from shelfrank.operators.ratings import explode_recent_ratings
from shelfrank.session import truncate_lineage
from shelfrank.sources import cache
from shelfrank.sources.inputs import Inputs
from shelfrank.sources.tables import Warehouse


def cached_recent_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the recent-ratings cache dump into the typed rows used by online scoring.

    One row per well-formed entry among a user's first 21. A malformed entry leaves a gap in the ranks.
    """
    return cache.cached_ratings(cache.user_entries(Inputs(spark, folder).recent_lists))


def recent_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the recent-ratings cache from the stored history, and return its ratings.

    Up to 21 rows per user, newest first. Run it when the storefront cache has lost entries.
    """
    return explode_recent_ratings(
        maintenance.rebuild_recent_cache(
            Warehouse.scratch(spark), Inputs(spark, folder).ratings
        )
    )


def unrated_similar_products(spark: SparkSession, folder: str) -> DataFrame:
    """For each product a user rated in the stream, return the nearest neighbours they hadn't rated.

    Up to 20 rows per user and trigger. These are the candidates for online scoring.
    """
    inputs = Inputs(spark, folder)
    triggers = inputs.streamed_ratings.withColumnRenamed("product_id", "trigger_id")
    return online.candidates(
        triggers, clean_lists(inputs.product_neighbors), inputs.ratings
    )


def online_scores_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every user's online list from their rating history to bootstrap the online job.

    One row per entry, with counts of the liked and other recent ratings that support it. Each user's
    latest rating is used as the trigger.
    """
    inputs = Inputs(spark, folder)
    lists = online.backfill(inputs.ratings, _materialize_clean_lists(inputs))
    return flatten(Warehouse.scratch(spark).store(schemas.BACKFILLED_LISTS, lists))


def online_scores_from_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every user's online list directly from the saved product vectors, without a similarity table.

    The result matches a backfill over the vectors' uncapped neighbour lists. Storage and shuffle
    volume scale with the number of ratings rather than quadratically with the catalogue size.
    """
    inputs = Inputs(spark, folder)
    lists = online.backfill(
        inputs.ratings, filter_valid_vectors(inputs.product_factors)
    )
    return flatten(Warehouse.scratch(spark).store(schemas.BACKFILLED_LISTS, lists))


def online_replay_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest whether, and at what rank, online scoring would have recommended each user's last rated product.

    One row per user with at least two distinct ratings. The latest is held out, and the previous one is
    the trigger.
    """
    inputs = Inputs(spark, folder)
    return online.backtest(inputs.ratings, _materialize_clean_lists(inputs))


def neighbor_rating_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each streamed rating from the user's stored ratings of similar products.

    One row per well-formed message. Predictions are similarity-weighted means, so a lower error against
    the actual scores indicates a better similarity table.
    """
    inputs = Inputs(spark, folder)
    events = inputs.streamed_ratings.select(
        "message_id", "user_id", "product_id", "score"
    )
    return predict_from_neighbors(
        events, inputs.ratings, clean_lists(inputs.product_neighbors)
    )


def _materialize_clean_lists(inputs: Inputs) -> DataFrame:
    """Materialize the cleaned neighbour lists, which are read twice: to generate candidates and to score them."""
    return truncate_lineage(clean_lists(inputs.product_neighbors.hint("rebalance")))
