"""Reference SQL for the saved model queries."""

from shelfrank.plans.shared_sql import (
    COMPLETE_RATINGS_CTE,
    PREDICTION_EXPR,
    PRODUCT_VECTORS_CTE,
    STREAMED_RATINGS_CTE,
    TOP_PREDICTIONS_CTE,
    USER_VECTORS_CTE,
    build_statement,
)

_MODEL_CTES = (USER_VECTORS_CTE, PRODUCT_VECTORS_CTE)

_PREDICTED_RATINGS_CTE = f"""
predicted AS (
    SELECT complete.*, {PREDICTION_EXPR} AS prediction
    FROM complete LEFT JOIN user_vectors USING (user_id) LEFT JOIN product_vectors USING (product_id))"""


def _build_top_unrated_sql(partition_key: str, candidate_key: str) -> str:
    return build_statement(
        *_MODEL_CTES,
        TOP_PREDICTIONS_CTE,
        select=f"""
SELECT {partition_key}, row_number() OVER (PARTITION BY {partition_key} ORDER BY round(score, 9) DESC, {candidate_key})::INT AS list_rank,
       {candidate_key}, score
FROM predictions ANTI JOIN ratings USING (user_id, product_id) QUALIFY list_rank <= 20""",
    )


PREDICT_PAIRS = build_statement(
    *_MODEL_CTES,
    select=f"""
SELECT user_id, product_id,
       CASE WHEN user_vector IS NOT NULL AND product_vector IS NOT NULL THEN 'scored'
            WHEN product_vector IS NOT NULL THEN 'cold_user' WHEN user_vector IS NOT NULL THEN 'cold_product'
            ELSE 'cold_both' END AS coverage,
       {PREDICTION_EXPR} AS prediction
FROM (SELECT DISTINCT user_id, product_id FROM ratings WHERE user_id IS NOT NULL AND product_id IS NOT NULL)
LEFT JOIN user_vectors USING (user_id) LEFT JOIN product_vectors USING (product_id)""",
)

USER_TOP_PRODUCTS = build_statement(
    *_MODEL_CTES, TOP_PREDICTIONS_CTE, select=" SELECT * FROM top_predictions"
)

USER_TOP_UNRATED_PRODUCTS = _build_top_unrated_sql("user_id", "product_id")

PRODUCT_TOP_AUDIENCE = _build_top_unrated_sql("product_id", "user_id")

SAVED_MODEL_RMSE = build_statement(
    COMPLETE_RATINGS_CTE,
    *_MODEL_CTES,
    _PREDICTED_RATINGS_CTE,
    """
compared AS (
    SELECT *, avg(score) OVER () AS global_mean, avg(score) OVER (PARTITION BY product_id) AS product_mean
    FROM predicted)""",
    select="""
SELECT (SELECT count(*) FROM complete) AS rating_count, count(*) AS scored_count,
       sqrt(avg((score - prediction) ^ 2)) AS rmse, sqrt(avg((score - global_mean) ^ 2)) AS global_mean_rmse,
       sqrt(avg((score - product_mean) ^ 2)) AS product_mean_rmse
FROM compared WHERE prediction IS NOT NULL""",
)

MODEL_ERROR_BY_ACTIVITY = build_statement(
    COMPLETE_RATINGS_CTE,
    *_MODEL_CTES,
    _PREDICTED_RATINGS_CTE,
    """
banded AS (
    SELECT *, (10 ^ floor(log10(count(*) OVER (PARTITION BY user_id))))::BIGINT AS user_band,
           (10 ^ floor(log10(count(*) OVER (PARTITION BY product_id))))::BIGINT AS product_band
    FROM predicted)""",
    select="""
SELECT user_band, product_band, count(*) AS rating_count, count(prediction) AS scored_count,
       sqrt(avg((score - prediction) ^ 2)) AS rmse, avg(abs(score - prediction)) AS mae
FROM banded GROUP BY ALL""",
)

RANKING_METRICS = build_statement(
    STREAMED_RATINGS_CTE,
    *_MODEL_CTES,
    TOP_PREDICTIONS_CTE,
    """
liked AS (SELECT DISTINCT user_id, product_id FROM streamed SEMI JOIN user_vectors USING (user_id) WHERE score > 3),
cutoffs AS (SELECT unnest([5, 10, 20]) AS cutoff),
per_user AS (
    SELECT cutoff, user_id, count(*) AS liked_count, count(*) FILTER (list_rank <= cutoff) AS hits,
           coalesce(sum(1 / log2(list_rank + 1)) FILTER (list_rank <= cutoff), 0) AS gain
    FROM cutoffs, liked LEFT JOIN top_predictions USING (user_id, product_id) GROUP BY ALL)""",
    select="""
SELECT cutoff, count(user_id) AS user_count, avg(hits / cutoff) AS mean_precision,
       avg(hits / liked_count) AS mean_recall,
       avg(gain / list_sum([1 / log2(place + 2) FOR place IN range(least(cutoff, liked_count))])) AS mean_ndcg
FROM cutoffs LEFT JOIN per_user USING (cutoff) GROUP BY cutoff""",
)
