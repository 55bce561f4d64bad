"""Product popularity and average score statistics.

Ratings are first reduced to counts and sums by map-side aggregation, so a hot product
contributes only one row per task to the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, lag, try_divide, when

from shelfrank.defaults import LIST_LENGTH, TIME_ZONE
from shelfrank.functions.dates import next_month, year_month
from shelfrank.functions.numbers import round_for_ranking
from shelfrank.operators.catalogue import explode_product_categories
from shelfrank.operators.ranking import add_global_row_number, top_k
from shelfrank.operators.ratings import complete


def with_month(ratings: DataFrame, time_zone: str = TIME_ZONE) -> DataFrame:
    """Filter to complete ratings and add a ``year_month`` column."""
    return complete(ratings).withColumn(
        "year_month", year_month(col("rated_at"), time_zone)
    )


def totals(ratings: DataFrame, *group_columns: str) -> DataFrame:
    """Compute ``rating_count`` and ``score_sum`` per group. Unlike means, these can be updated incrementally."""
    return ratings.groupBy(*group_columns).agg(
        count("*").alias("rating_count"), F.sum("score").alias("score_sum")
    )


def roll_up_totals(subtotals: DataFrame, *group_columns: str) -> DataFrame:
    """Roll up totals to a coarser grain."""
    return (
        subtotals.groupBy(*group_columns)
        .sum("rating_count", "score_sum")
        .toDF(*group_columns, "rating_count", "score_sum")
    )


def with_average(
    rating_totals: DataFrame, output_column: str = "avg_score"
) -> DataFrame:
    """Add the mean score, computed from ``score_sum`` and ``rating_count``."""
    return rating_totals.withColumn(
        output_column, try_divide("score_sum", "rating_count")
    )


def compute_monthly_totals(ratings: DataFrame, time_zone: str = TIME_ZONE) -> DataFrame:
    """Compute rating totals per product and month."""
    return totals(with_month(ratings, time_zone), "product_id", "year_month")


def average_scores(ratings: DataFrame) -> DataFrame:
    """Compute ``rating_count`` and ``avg_score`` per product."""
    return with_average(totals(complete(ratings), "product_id")).drop("score_sum")


def order_by_rating_count() -> list[Column]:
    return [desc("rating_count"), asc("product_id")]


def order_by_latest_month() -> list[Column]:
    return [desc("year_month"), *order_by_rating_count()]


def order_by_average_score() -> list[Column]:
    return [round_for_ranking("avg_score").desc(), asc("product_id")]


def rank_monthly_counts(ratings: DataFrame, time_zone: str = TIME_ZONE) -> DataFrame:
    """Return monthly counts with an ``overall_rank``, ordered by latest month, then highest rating count."""
    return add_global_row_number(
        compute_monthly_totals(ratings, time_zone).drop("score_sum"),
        order_by_latest_month(),
        "overall_rank",
    )


def rank_average_scores(ratings: DataFrame) -> DataFrame:
    """Return each product's average score with its ``overall_rank``."""
    return add_global_row_number(
        average_scores(ratings), order_by_average_score(), "overall_rank"
    )


def get_monthly_top_by_category(
    ratings: DataFrame, products: DataFrame, length: int = LIST_LENGTH
) -> DataFrame:
    """Return the most rated products per category and month, with their share of the group's ratings."""
    group_columns = ["category", "year_month"]
    counts = compute_monthly_totals(ratings).join(
        explode_product_categories(products), "product_id"
    )
    category_share = try_divide("rating_count", "group_count").alias("category_share")
    return (
        top_k(counts, group_columns, order_by_rating_count(), length)
        .join(
            counts.groupBy(group_columns).agg(
                F.sum("rating_count").alias("group_count")
            ),
            group_columns,
        )
        .select(
            *group_columns, "list_rank", "product_id", "rating_count", category_share
        )
    )


def get_best_rated_by_category(
    ratings: DataFrame, products: DataFrame, length: int = LIST_LENGTH
) -> DataFrame:
    """Return the products with the highest average score per category, along with the category average."""
    product_stats = with_average(totals(complete(ratings), "product_id")).join(
        explode_product_categories(products), "product_id"
    )
    category_stats = with_average(
        roll_up_totals(product_stats, "category"), "category_avg_score"
    )
    return (
        top_k(
            product_stats,
            ["category"],
            [round_for_ranking("avg_score").desc(), *order_by_rating_count()],
            length,
        )
        .join(category_stats.select("category", "category_avg_score"), "category")
        .select(
            "category",
            "list_rank",
            "product_id",
            "avg_score",
            "rating_count",
            "category_avg_score",
        )
    )


def find_trending_products(ratings: DataFrame, length: int = LIST_LENGTH) -> DataFrame:
    """For each month, find the products with the largest month-over-month increase in rating count."""
    # Each product has one row per month here, so window partitions stay small even for hot products.
    product_window = Window.partitionBy("product_id").orderBy("year_month")
    is_consecutive_month = col("year_month") == lag(next_month(col("year_month"))).over(
        product_window
    )
    gains = (
        compute_monthly_totals(ratings)
        .withColumn(
            "previous_count",
            when(
                is_consecutive_month, lag("rating_count").over(product_window)
            ).otherwise(0),
        )
        .withColumn("gain", col("rating_count") - col("previous_count"))
        .where(col("gain") > 0)
    )
    return top_k(gains, ["year_month"], [desc("gain"), "product_id"], length).select(
        "year_month",
        "list_rank",
        "product_id",
        "rating_count",
        "previous_count",
        "gain",
    )
