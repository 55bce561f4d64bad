"""Single-pass approximate statistics. Tasks shuffle bounded-size sketches instead of ids."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    inline,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from shelfrank.operators.statistics import with_month

ALL_MONTHS = 0


def estimate_monthly_raters(ratings: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate the number of distinct users who rated each product, per month and overall (``ALL_MONTHS``).

    A theta sketch keeps the ``2**precision`` smallest hashes of the ids. It is exact up to that
    many users and has a standard error of ``2**(-precision / 2)`` beyond. Monthly and overall rows
    both come from a sketch union, which trims the sketch to just those hashes, so estimates are
    unaffected by duplicates or row order.
    """
    return (
        with_month(ratings)
        .groupBy("product_id", "year_month")
        .agg(
            count("*").alias("rating_count"),
            theta_sketch_agg("user_id", precision).alias("raters"),
        )
        .withColumn("year_month", explode(array("year_month", lit(ALL_MONTHS))))
        .groupBy("product_id", "year_month")
        .agg(
            F.sum("rating_count").alias("rating_count"),
            theta_sketch_estimate(theta_union_agg("raters", precision)).alias(
                "approx_raters"
            ),
        )
    )


def find_monthly_heavy_hitters(
    ratings: DataFrame, min_share: float = 0.01, error: float = 0.0025
) -> DataFrame:
    """Find the products with more than ``min_share`` of their month's ratings.

    Counts are off by at most ``error`` times the month's total, regardless of row order. No product
    above ``min_share`` is missed, and none below ``min_share - 2 * error`` is reported.
    """
    # A frequent-items sketch that tracks n items is off by at most 3.5 / n of the total.
    max_items_tracked = math.ceil(3.5 / error)
    max_heavy_hitters = math.ceil(1 / (min_share - 2 * error))
    top_products = call_function(
        "approx_top_k", "product_id", lit(max_heavy_hitters), lit(max_items_tracked)
    )
    return (
        with_month(ratings)
        .groupBy("year_month")
        .agg(count("*").alias("month_total"), top_products.alias("leaders"))
        .select(
            "year_month",
            inline("leaders").alias("product_id", "approx_count"),
            "month_total",
        )
        .where(col("approx_count") > col("month_total") * (min_share - error))
    )
