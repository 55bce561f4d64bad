"""Prediction error and ranking metrics for evaluating a factor model."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    avg,
    col,
    collect_list,
    count,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    log10,
    log2,
    map_from_arrays,
    percentile_approx,
    sequence,
    sqrt,
    try_divide,
    when,
)

from shelfrank.defaults import GOOD_SCORE
from shelfrank.functions.entries import empty_if_null
from shelfrank.functions.numbers import root_mean_square, total
from shelfrank.operators.factorization.model import FactorModel
from shelfrank.operators.joins import lookup
from shelfrank.operators.lists import flatten
from shelfrank.operators.ratings import PAIR_KEY, complete, get_rated_pairs
from shelfrank.operators.search.exact import top_predictions
from shelfrank.operators.statistics import with_month
from shelfrank.session import truncate_lineage

CUTOFFS = (5, 10, 20)
QUANTILE_PERCENTS = (50, 90, 99)


def compute_error_totals(
    ratings: DataFrame, model: FactorModel, *group_cols: str
) -> DataFrame:
    """Compute the additive metrics ``rating_count``, ``scored_count`` and ``squared_error`` per group."""
    predictions = model.predict(
        ratings.select(*dict.fromkeys([*PAIR_KEY, "score", *group_cols]))
    )
    return predictions.groupBy(*group_cols).agg(
        *_count_aggregates(), total(_error() ** 2).alias("squared_error")
    )


def compare_to_mean_baselines(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Compare the model's RMSE with global-mean and per-product-mean baselines on the same ratings.

    All three are derived from a few per-product sums, so the ratings are scanned only once.
    """
    score_if_predicted = when(isnotnull("prediction"), col("score"))
    product_stats = (
        model.predict(complete(ratings).select(*PAIR_KEY, "score"))
        .groupBy("product_id")
        .agg(
            *_count_aggregates(),
            F.sum("score").alias("score_sum"),
            F.sum(score_if_predicted).alias("scored_sum"),
            F.sum(score_if_predicted**2).alias("scored_squares"),
            F.sum(_error() ** 2).alias("model_error"),
        )
    )
    mean = try_divide("score_sum", "rating_count")
    baseline_sse = (
        col("scored_squares")
        - 2 * mean * col("scored_sum")
        + col("scored_count") * mean**2
    )
    sums = product_stats.withColumn("product_mean_error", baseline_sse).drop(
        "product_id"
    )
    return sums.agg(*(total(column).alias(column) for column in sums.columns)).select(
        "rating_count",
        "scored_count",
        root_mean_square("model_error", "scored_count").alias("rmse"),
        root_mean_square(baseline_sse, "scored_count").alias("global_mean_rmse"),
        root_mean_square("product_mean_error", "scored_count").alias(
            "product_mean_rmse"
        ),
    )


def error_by_activity(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Compute error and coverage, bucketed by the order of magnitude of the user and product rating counts."""
    ratings = complete(ratings)
    bucket = F.pow(10.0, floor(log10(count("*")))).cast("bigint")

    bucketed = ratings.select(*PAIR_KEY, "score")
    for entity in ("user", "product"):
        bucketed = lookup(
            bucketed,
            ratings.groupBy(f"{entity}_id").agg(bucket.alias(f"{entity}_band")),
            f"{entity}_id",
        )
    return (
        model.predict(bucketed)
        .groupBy("user_band", "product_band")
        .agg(
            *_count_aggregates(),
            sqrt(avg(_error() ** 2)).alias("rmse"),
            avg(F.abs(_error())).alias("mae"),
        )
    )


def monthly_error_quantiles(
    ratings: DataFrame,
    model: FactorModel,
    percents: Sequence[int] = QUANTILE_PERCENTS,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate monthly quantiles of the absolute error, with relative rank error at most ``rank_error``."""
    quantiles = percentile_approx(
        F.abs(_error()),
        [percent / 100 for percent in percents],
        math.ceil(1 / rank_error),
    )
    return (
        model.predict(with_month(ratings).select(*PAIR_KEY, "score", "year_month"))
        .groupBy("year_month")
        .agg(
            *_count_aggregates(),
            map_from_arrays(lit(list(percents)), quantiles).alias("quantiles"),
        )
        .select("*", explode("quantiles").alias("quantile_pct", "abs_error"))
        .select("year_month", "quantile_pct", "scored_count", "abs_error")
    )


def compute_ranking_metrics(
    holdout_ratings: DataFrame,
    model: FactorModel,
    cutoffs: Sequence[int] = CUTOFFS,
    threshold: float = GOOD_SCORE,
) -> DataFrame:
    """Compute mean precision, recall and NDCG at each cutoff. Later ratings above ``threshold`` count as relevant."""
    relevant = truncate_lineage(
        get_rated_pairs(holdout_ratings.where(col("score") > threshold))
    )
    eval_users = model.users.join(
        relevant.groupBy("user_id").agg(count("*").alias("liked_count")), "user_id"
    )
    hits = (
        flatten(top_predictions(eval_users, model.products, max(cutoffs)))
        .join(relevant, PAIR_KEY, "left_semi")
        .groupBy("user_id")
        .agg(collect_list("list_rank").alias("places"))
    )
    # An all-null row, ignored by the aggregates, keeps every cutoff in the result even with no users to evaluate.
    placeholder_row = relevant.sparkSession.range(1, numPartitions=1).drop("id")
    ideal_ranks = sequence(lit(1), least("cutoff", "liked_count"))
    return (
        eval_users.join(hits, "user_id", "left")
        .select("liked_count", empty_if_null("places").alias("places"))
        .unionByName(placeholder_row, allowMissingColumns=True)
        .withColumn("cutoff", explode(lit(list(cutoffs))))
        .withColumn("hits", F.filter("places", lambda rank: rank <= col("cutoff")))
        .groupBy("cutoff")
        .agg(
            count("liked_count").alias("user_count"),
            avg(array_size("hits") / col("cutoff")).alias("mean_precision"),
            avg(array_size("hits") / col("liked_count")).alias("mean_recall"),
            avg(_discounted_gain(col("hits")) / _discounted_gain(ideal_ranks)).alias(
                "mean_ndcg"
            ),
        )
    )


def _error() -> Column:
    return col("score") - col("prediction")


def _count_aggregates() -> list[Column]:
    return [count("*").alias("rating_count"), count("prediction").alias("scored_count")]


def _discounted_gain(ranks: Column) -> Column:
    return aggregate(ranks, lit(0.0), lambda acc, rank: acc + 1 / log2(rank + 1))
