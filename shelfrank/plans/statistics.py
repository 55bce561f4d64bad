"""Queries for product popularity and average scores."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs import deliveries
from shelfrank.jobs import statistics as statistics_job
from shelfrank.operators import ratings, sketches, statistics
from shelfrank.sources.inputs import Inputs
from shelfrank.sources.tables import Warehouse

SHOP_TIME_ZONE = "Asia/Shanghai"


def static_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Run the statistics job and return its monthly rating counts joined with its average scores.

    Returns one row per product and UTC month. These statistics provide the most popular and top-rated
    recommendations, which need no model.
    """
    warehouse = Warehouse.scratch(spark)
    statistics_job.rebuild(warehouse, Inputs(spark, folder).ratings)
    return statistics_job.side_by_side(warehouse)


def incremental_static_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Store the statistics, then update them incrementally from the rating file without rescanning history.

    Returns one row per product and month, matching a full recompute. ``added_count`` is the number of
    ratings contributed by the file.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    statistics_job.rebuild(warehouse, inputs.ratings)
    join_keys = ["product_id", "year_month"]
    added_counts_df = deliveries.count_ratings(
        warehouse, inputs.rating_lines, "rating_lines"
    )
    return (
        statistics_job.side_by_side(warehouse)
        .join(
            added_counts_df.withColumnRenamed("rating_count", "added_count"),
            join_keys,
            "left",
        )
        .fillna({"added_count": 0})
        .select(*join_keys, "rating_count", "added_count", "avg_score")
    )


def monthly_hot_products(spark: SparkSession, folder: str) -> DataFrame:
    """Rank monthly rating counts in the shop's time zone by month, then by count, both descending.

    Returns one row per product and month with a global rank, so results can be paginated by rank range.
    """
    return statistics.rank_monthly_counts(Inputs(spark, folder).ratings, SHOP_TIME_ZONE)


def average_score_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all products by their average score.

    Returns one row per rated product. No minimum rating count is applied, so interpret the average
    together with ``rating_count``.
    """
    return statistics.rank_average_scores(Inputs(spark, folder).ratings)


def category_monthly_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most rated products for each category and month.

    Returns up to 20 rows per category and month, each with its share of the category's ratings. A
    product is counted in every category listed in any of its catalogue rows.
    """
    inputs = Inputs(spark, folder)
    return statistics.get_monthly_top_by_category(inputs.ratings, inputs.products)


def category_best_rated(spark: SparkSession, folder: str) -> DataFrame:
    """Find the products with the highest average score in each category.

    Returns up to 20 rows per category, with the category average for comparison. Ties are broken by
    descending rating count.
    """
    inputs = Inputs(spark, folder)
    return statistics.get_best_rated_by_category(inputs.ratings, inputs.products)


def trending_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the products with the largest month-over-month increase in rating count.

    Returns up to 20 rows per month. The baseline is the previous calendar month, so new products can
    outrank consistently popular ones.
    """
    return statistics.find_trending_products(Inputs(spark, folder).ratings)


def rating_matrix_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the users and products in the training data by rating count, partner count and time span.

    Returns one row per user and per product. ``partner_count`` is the number of distinct products per
    user, or distinct users per product; the model is least reliable where it is low.
    """
    return ratings.profile_rating_matrix(Inputs(spark, folder).ratings)


def approx_monthly_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct users who rated each product, per month and overall (month 0).

    Returns one row per product and month, including the exact rating count. A large gap between the two
    counts means that the ratings come from only a few accounts.
    """
    return sketches.estimate_monthly_raters(Inputs(spark, folder).ratings)


def approx_hot_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters (products with more than 1% of a month's ratings) and their approximate counts.

    Uses one small sketch per month. Every product above 1% is reported, and none below 0.5%.
    """
    return sketches.find_monthly_heavy_hitters(Inputs(spark, folder).ratings)
