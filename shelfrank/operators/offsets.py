"""Baseline bias model: score = global mean + product bias + user bias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, try_divide, zeroifnull

from shelfrank.defaults import ITERATIONS
from shelfrank.operators.joins import lookup
from shelfrank.operators.ratings import PAIR_KEY, union_entities, complete
from shelfrank.operators.statistics import totals
from shelfrank.session import truncate_lineage, iterating_over

# Pseudo-count of average ratings that shrinks the bias toward 0 for ids with few ratings.
DAMPING = 10.0

_ITERATIONS_PER_CHECKPOINT = 2


def compute_adjusted_scores(
    ratings: DataFrame, damping: float = DAMPING, iterations: int = ITERATIONS
) -> DataFrame:
    """Fit product and user biases with alternating updates, starting from 0.

    ``adjusted_score`` is the global mean plus the entity's bias: for a product, the score an average user would give.
    """
    if iterations < 1:
        raise ValueError(f"The number of iterations must be positive: {iterations}")
    with iterating_over(totals(complete(ratings), *PAIR_KEY)) as pairs:
        mean_expr = zeroifnull(try_divide(F.sum("score_sum"), F.sum("rating_count")))
        mean_score, user_count, product_count = pairs.agg(
            mean_expr, *map(count_distinct, PAIR_KEY)
        ).first()
        residual = col("score_sum") - col("rating_count") * (col("offset") + mean_score)
        rating_count = F.sum("rating_count")
        agg_exprs = [
            rating_count.alias("rating_count"),
            (F.sum(residual) / (rating_count + damping)).alias("offset"),
        ]

        def update_biases(
            group_key: str, fixed_biases: DataFrame, fixed_count: int
        ) -> DataFrame:
            joined = lookup(
                pairs,
                fixed_biases.drop("rating_count"),
                fixed_biases.columns[0],
                at_most=fixed_count,
            )
            return joined.groupBy(group_key).agg(*agg_exprs)

        user_biases = pairs.select("user_id").distinct().withColumn("offset", lit(0.0))
        for remaining in reversed(range(iterations)):
            product_biases = update_biases("product_id", user_biases, user_count)
            if remaining % _ITERATIONS_PER_CHECKPOINT == 0:
                product_biases = truncate_lineage(product_biases)
            user_biases = update_biases("user_id", product_biases, product_count)
        biases = union_entities(truncate_lineage(user_biases), product_biases)
    return biases.withColumn("adjusted_score", col("offset") + mean_score).drop(
        "offset"
    )
