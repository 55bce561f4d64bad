"""Queries that apply or evaluate the saved factor model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from shelfrank.defaults import TIE_DECIMALS
from shelfrank.jobs import offline
from shelfrank.operators import evaluation
from shelfrank.operators.factorization.model import FactorModel
from shelfrank.operators.lists import flatten
from shelfrank.operators.ratings import union_entities, get_rated_pairs
from shelfrank.operators.search import approximate, exact
from shelfrank.sources.inputs import Inputs
from shelfrank.sources.tables import Warehouse


def predict_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a score for every rated pair, or report which of its vectors the model is missing.

    One row per distinct user and product. An invalid vector counts as missing.
    """
    inputs, model = _load_inputs_and_model(spark, folder)
    return model.predict(get_rated_pairs(inputs.ratings))


def user_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each user's top products, including those they have already rated.

    Up to 20 rows per user, for positive predictions only. The search is exact.
    """
    _, model = _load_inputs_and_model(spark, folder)
    return flatten(offline.publish_user_lists(Warehouse.scratch(spark), model))


def user_top_unrated_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's top products, excluding those they have already rated.

    Up to 20 rows per user. Rated products are removed before top-k selection, so even the most active
    users get full lists.
    """
    inputs, model = _load_inputs_and_model(spark, folder)
    return flatten(
        exact.top_predictions(
            model.users, model.products, excluded=get_rated_pairs(inputs.ratings)
        )
    )


def product_top_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's top users by predicted score, excluding those who have already rated it.

    Up to 20 rows per product. These are the users to target first when promoting it.
    """
    inputs, model = _load_inputs_and_model(spark, folder)
    return flatten(
        exact.top_predictions(
            model.products, model.users, excluded=get_rated_pairs(inputs.ratings)
        )
    )


def approx_user_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find each user's approximate top products without scoring the whole catalogue for every user.

    Up to 20 rows per user, with exact predicted scores. About 96% of the entries also appear in the
    exact lists.
    """
    _, model = _load_inputs_and_model(spark, folder)
    return flatten(approximate.top_predictions(model.users, model.products).found)


def fold_in_newcomers(spark: SparkSession, folder: str) -> DataFrame:
    """Fold new users and products into a copy of the model, and return one row per new vector element.

    Each new vector is solved from the saved vectors of the products the user rated, or of the users who
    rated the product, so it can be served before the next training run.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    offline.save_model(
        warehouse, FactorModel(inputs.user_factors, inputs.product_factors)
    )
    new_factors = offline.add_newcomers(warehouse, inputs.ratings)
    return (
        union_entities(new_factors.users, new_factors.products)
        .select(
            "kind",
            "entity_id",
            posexplode("features").alias("dimension", "factor"),
            "rating_count",
        )
        .withColumns(
            {
                "dimension": col("dimension") + 1,
                "factor": F.round("factor", TIE_DECIMALS),
            }
        )
    )


def saved_model_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the model's RMSE on the stored ratings with the global-mean and product-mean baselines.

    A single row. All three errors are computed over the same ratings, and are null if the model can't
    score any. A model that doesn't outperform the baselines should be retrained.
    """
    inputs, model = _load_inputs_and_model(spark, folder)
    return evaluation.compare_to_mean_baselines(inputs.ratings, model)


def model_error_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the model's error and coverage by user activity and product popularity.

    One row per user band and product band, where a band is the rating count rounded down to a power of
    ten. This exposes weak segments that an overall metric would hide.
    """
    inputs, model = _load_inputs_and_model(spark, folder)
    return evaluation.error_by_activity(inputs.ratings, model)


def approx_error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of the model's absolute error for each month.

    Three rows per month, for p50, p90 and p99. The upper quantiles show how large the worst errors are.
    """
    inputs, model = _load_inputs_and_model(spark, folder)
    return evaluation.monthly_error_quantiles(inputs.ratings, model)


def ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and NDCG of the model's top-k lists against the products users liked in the stream.

    One row each for k = 5, 10 and 20. A model can predict scores accurately and still rank products
    poorly.
    """
    inputs, model = _load_inputs_and_model(spark, folder)
    return evaluation.compute_ranking_metrics(inputs.streamed_ratings, model)


def _load_inputs_and_model(
    spark: SparkSession, folder: str
) -> tuple[Inputs, FactorModel]:
    inputs = Inputs(spark, folder)
    return inputs, FactorModel.from_saved(inputs.user_factors, inputs.product_factors)
