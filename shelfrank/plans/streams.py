"""Queries that run a streaming job over all available messages and return its final output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, size

from shelfrank import schemas
from shelfrank.operators.factorization.model import FactorModel
from shelfrank.operators.lists import flatten
from shelfrank.operators.neighbors import clean_lists
from shelfrank.operators.ratings import explode_recent_ratings
from shelfrank.operators.serving import current_lists
from shelfrank.session import run_in_parallel
from shelfrank.sources.inputs import Inputs
from shelfrank.sources.tables import StoredTable, Warehouse
from shelfrank.streaming.ratings import (
    DistinctRatings,
    Ingest,
    LatestRatings,
    RecentRatings,
)
from shelfrank.streaming.recommenders import (
    CachedRecommender,
    RecommendationLog,
    StatefulRecommender,
)
from shelfrank.streaming.statistics import (
    DailyModelError,
    HourlyHotProducts,
    LiveStatistics,
)


def online_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Run the online job, seeded with the served lists, and return every user's final list.

    Returns one row per entry, or a row with rank 0 for an empty list. A user's latest message overwrites
    their list, even if the new list is empty. Users with no messages keep their existing list.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    neighbors_table = warehouse.keyed(schemas.PRODUCT_LISTS)
    current_lists_df = current_lists(inputs.served_lists)
    job = CachedRecommender(
        warehouse,
        inputs.ratings,
        neighbors_table,
        inputs.recent_lists,
        current_lists_df,
    )
    run_in_parallel(
        spark, lambda: _materialize_clean_lists(warehouse, inputs), job.prepare
    )
    return flatten(
        job.catch_up(inputs.message_source).drop("message_id"), keep_empty=True
    )


def stream_stateful_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Build online lists from the recent ratings in the job's state, excluding newly rated products.

    Returns one row per entry for users who sent a message, or a row with rank 0 for an empty list. The
    result is independent of arrival order.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    job = StatefulRecommender(
        warehouse, inputs.ratings, _materialize_clean_lists(warehouse, inputs)
    )
    return flatten(job.catch_up(inputs.message_source), keep_empty=True)


def stream_event_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Log the recommendation list triggered by each message, and return its length and top entry.

    Returns one row per well-formed message. The log is an audit trail of what each user was offered and when.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    job = RecommendationLog(
        warehouse, inputs.ratings, _materialize_clean_lists(warehouse, inputs)
    )
    return job.catch_up(inputs.message_source).select(
        "message_id",
        "user_id",
        size("recommends").alias("list_length"),
        get("recommends.product_id", 0).alias("best_product_id"),
        get("recommends.score", 0).alias("best_score"),
    )


def stream_ingest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the stream into an append-only table and quarantine malformed messages.

    Returns one row per well-formed message, including redeliveries. This table is the source of truth
    for rebuilding downstream tables.
    """
    return Ingest(Warehouse.scratch(spark)).catch_up(
        Inputs(spark, folder).message_source
    )


def stream_drop_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate streamed ratings so that each is stored once, even if redelivered.

    Returns one row per distinct user, product, score and timestamp, regardless of payload formatting.
    """
    return DistinctRatings(Warehouse.scratch(spark)).catch_up(
        Inputs(spark, folder).message_source
    )


def stream_recent_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Update each user's most recent ratings from the stream.

    Returns up to 21 rows per user, combining stored and streamed ratings. This can replace the external
    cache.
    """
    inputs = Inputs(spark, folder)
    return explode_recent_ratings(
        RecentRatings(Warehouse.scratch(spark), inputs.ratings).catch_up(
            inputs.message_source
        )
    )


def stream_upsert_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed ratings into the table holding the latest rating per user and product.

    Returns one row per user and product, flagged if it came from the stream. Training on this table
    excludes superseded ratings.
    """
    inputs = Inputs(spark, folder)
    return LatestRatings(Warehouse.scratch(spark), inputs.ratings).catch_up(
        inputs.message_source
    )


def stream_static_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update monthly rating counts and average scores from the stream.

    Returns one row per product and month, matching a full recompute. Late ratings count in their event-time month.
    """
    inputs = Inputs(spark, folder)
    return LiveStatistics(Warehouse.scratch(spark), inputs.ratings).catch_up(
        inputs.message_source
    )


def stream_hourly_hot_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most rated products in each hour, using only on-time messages.

    Returns up to 20 rows per hour. Ratings whose event time is more than an hour from their arrival
    time are dropped because they do not reflect current activity.
    """
    return HourlyHotProducts(Warehouse.scratch(spark)).catch_up(
        Inputs(spark, folder).message_source
    )


def stream_model_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the saved model's daily RMSE on streamed ratings, and the number of ratings it could score.

    Returns one row per UTC arrival day. A rising error or a falling share of scored ratings indicates
    that the model needs retraining.
    """
    inputs = Inputs(spark, folder)
    model = FactorModel.from_saved(inputs.user_factors, inputs.product_factors)
    return DailyModelError(Warehouse.scratch(spark), model).catch_up(
        inputs.message_source
    )


def _materialize_clean_lists(warehouse: Warehouse, inputs: Inputs) -> StoredTable:
    return warehouse.fill(schemas.PRODUCT_LISTS, clean_lists(inputs.product_neighbors))
