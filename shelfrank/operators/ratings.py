"""Cleaning, splitting and profiling the rating table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    desc,
    every,
    isnotnull,
    isnull,
    lit,
    sort_array,
    stack,
    struct,
    when,
)

from shelfrank.defaults import RECENT_COUNT, SEED, TRAIN_FRACTION
from shelfrank.functions.entries import empty_if_null
from shelfrank.functions.numbers import is_finite, total, uniform
from shelfrank.operators.lists import flatten
from shelfrank.operators.ranking import top_k

PAIR_KEY = ["user_id", "product_id"]
RATING_COLUMNS = [*PAIR_KEY, "score", "rated_at"]


def complete(ratings: DataFrame) -> DataFrame:
    """Return ratings with all four fields non-null and a finite score. Duplicates are kept."""
    return _drop_null_ids(ratings).where(isnotnull("rated_at") & is_finite("score"))


def get_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct non-null (user_id, product_id) pairs, even if the score or timestamp is invalid."""
    return _drop_null_ids(ratings).select(PAIR_KEY).distinct()


def get_latest_per_pair(ratings: DataFrame) -> DataFrame:
    """Return the latest rating for each user-product pair, breaking timestamp ties by highest score."""
    latest = F.max(struct("rated_at", "score")).alias("newest")
    return (
        ratings.groupBy(PAIR_KEY)
        .agg(latest)
        .select(*PAIR_KEY, "newest.score", "newest.rated_at")
    )


def recents(
    ratings: DataFrame, limit: int = RECENT_COUNT, order_by: str = "rated_at"
) -> DataFrame:
    """Collect each user's latest ``limit`` (``order_by``, product_id, score) entries into ``recents``, newest first."""
    fields = [order_by, "product_id", "score"]
    return (
        top_k(ratings, ["user_id"], [desc(field) for field in fields], limit)
        .groupBy("user_id")
        .agg(sort_array(collect_list(struct(*fields)), asc=False).alias("recents"))
    )


def merge_recent_ratings(
    incoming: DataFrame, stored: DataFrame, limit: int = RECENT_COUNT
) -> DataFrame:
    """For each user in ``incoming``, merge in their ``stored`` recent ratings and keep the latest ``limit``."""
    newest_first = sort_array(concat("recents", empty_if_null("stored")), asc=False)
    joined = incoming.join(
        stored.withColumnRenamed("recents", "stored"), "user_id", "left"
    )
    return joined.select("user_id", F.slice(newest_first, 1, limit).alias("recents"))


def explode_recent_ratings(user_recents: DataFrame) -> DataFrame:
    """Return one row per recent rating, with ``list_rank`` 1 for the newest."""
    return flatten(user_recents, "recents").select(
        "user_id", "list_rank", "product_id", "score", "rated_at"
    )


def split(
    ratings: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``side`` column that assigns each rating to 'train' or 'test'.

    The assignment is derived from the row's values, so it is the same for duplicate rows,
    deterministic across runs and independent of partitioning.
    """
    return ratings.withColumn(
        "side",
        when(uniform(seed, *RATING_COLUMNS) < train_fraction, "train").otherwise(
            "test"
        ),
    )


def assign_folds(ratings: DataFrame, fold_count: int, seed: int = SEED) -> DataFrame:
    """Add a 1-based ``fold``, assigned per user-product pair so that duplicates cannot leak into training."""
    return ratings.withColumn(
        "fold", (uniform(seed, *PAIR_KEY) * fold_count).cast("int") + 1
    )


def union_entities(users: DataFrame, products: DataFrame) -> DataFrame:
    """Union user and product tables with the same column layout, keyed by ``kind`` and ``entity_id``."""
    users = users.select(lit("user").alias("kind"), "*").withColumnRenamed(
        "user_id", "entity_id"
    )
    return users.union(products.select(lit("product"), "*"))


def profile_rating_matrix(ratings: DataFrame) -> DataFrame:
    """Return the rating count, distinct pair count and time range for each user and product usable in training."""
    stacked_ids = stack(lit(2), lit("user"), "user_id", lit("product"), "product_id")
    return (
        complete(ratings)
        .groupBy(PAIR_KEY)
        .agg(
            count("*").alias("repeats"),
            F.min("rated_at").alias("first"),
            F.max("rated_at").alias("last"),
        )
        .select("*", stacked_ids.alias("kind", "entity_id"))
        .groupBy("kind", "entity_id")
        .agg(
            F.sum("repeats").alias("rating_count"),
            count("*").alias("partner_count"),
            F.min("first").alias("first_rated_at"),
            F.max("last").alias("last_rated_at"),
        )
    )


def audit_integrity(
    ratings: DataFrame, products: DataFrame, users: DataFrame
) -> DataFrame:
    """Count rows with nulls, non-finite scores, duplicates, or ids missing from the product or user table."""
    row_count = col("count")
    has_null_id = isnull("user_id") | isnull("product_id")
    has_null = has_null_id | isnull("score") | isnull("rated_at")
    quality_checks = (
        ratings.groupBy(RATING_COLUMNS)
        .count()
        .groupBy(PAIR_KEY)
        .agg(
            F.sum(row_count).alias("count"),
            F.sum(row_count - 1).alias("repeated_rows"),
            F.sum(when(has_null, row_count)).alias("null_fields"),
            F.sum(when(~is_finite("score"), row_count)).alias("non_finite"),
        )
        .agg(
            total(row_count).alias("all_rows"),
            total("null_fields").alias("null_field"),
            total("non_finite").alias("non_finite_score"),
            total("repeated_rows").alias("repeated_row"),
            total(when(~has_null_id, row_count - 1)).alias("repeated_pair"),
        )
        .unpivot([], None, "check_name", "row_count")
    )
    return quality_checks.union(_count_unknown_ids(ratings, "product", products)).union(
        _count_unknown_ids(ratings, "user", users)
    )


def _drop_null_ids(ratings: DataFrame) -> DataFrame:
    return ratings.where(isnotnull("user_id") & isnotnull("product_id"))


def _count_unknown_ids(
    ratings: DataFrame, kind: str, reference_df: DataFrame
) -> DataFrame:
    """Return one row with the number of ratings whose id is missing from ``reference_df``.

    Hot keys are partially aggregated before the shuffle.
    """
    id_col = f"{kind}_id"
    return (
        ratings.select(id_col, lit(True).alias("is_rating"))
        .union(reference_df.select(id_col, lit(False)))
        .where(isnotnull(id_col))
        .groupBy(id_col)
        .agg(when(every("is_rating"), count("*")).alias("unknown"))
        .agg(lit(f"unknown_{kind}"), total("unknown"))
    )
