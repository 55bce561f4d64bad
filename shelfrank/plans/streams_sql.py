"""Reference SQL for the output of the streaming queries after all messages are processed."""

from shelfrank.plans.online_sql import CACHED_RECENT_RATINGS
from shelfrank.plans.shared_sql import (
    RECENCY_RANK_EXPR,
    COMPLETE_RATINGS_CTE,
    CURRENT_LISTS_CTE,
    RATING_HISTORY_CTE,
    ONLINE_SCORING_CTE,
    PREDICTION_EXPR,
    PRODUCT_VECTORS_CTE,
    SIMILARITIES_CTE,
    STREAMED_RATINGS_CTE,
    USER_VECTORS_CTE,
    explode_entries_outer,
    to_year_month,
    build_statement,
)

_NEW_LISTS_SELECT = """
SELECT user_id, coalesce(list_rank, 0) AS list_rank, product_id, score FROM requests LEFT JOIN online USING (request)"""

ONLINE_RECOMMENDATIONS = build_statement(
    STREAMED_RATINGS_CTE,
    SIMILARITIES_CTE,
    CURRENT_LISTS_CTE,
    f"""
requests AS (
    SELECT user_id AS request, user_id, arg_max(product_id, message_id) AS trigger_id
    FROM streamed GROUP BY ALL),
recents AS (SELECT *, user_id AS request FROM ({CACHED_RECENT_RATINGS})),
rated AS (FROM ratings)""",
    ONLINE_SCORING_CTE,
    select=f"""{_NEW_LISTS_SELECT}
UNION ALL
SELECT user_id, place, e.product_id, e.score
FROM {explode_entries_outer("current_lists")} ANTI JOIN requests USING (user_id)""",
)

STREAM_STATEFUL_RECOMMENDATIONS = build_statement(
    COMPLETE_RATINGS_CTE,
    STREAMED_RATINGS_CTE,
    RATING_HISTORY_CTE,
    SIMILARITIES_CTE,
    f"""
recents AS (SELECT *, user_id AS request, {RECENCY_RANK_EXPR} AS age FROM history QUALIFY age <= 21),
requests AS (
    SELECT request, user_id, product_id AS trigger_id FROM recents SEMI JOIN streamed USING (user_id) WHERE age = 1),
rated AS (FROM history)""",
    ONLINE_SCORING_CTE,
    select=_NEW_LISTS_SELECT,
)

STREAM_EVENT_RECOMMENDATIONS = build_statement(
    STREAMED_RATINGS_CTE,
    SIMILARITIES_CTE,
    """
requests AS (
    SELECT message_id AS request, user_id, product_id AS trigger_id, score AS rating,
           row_number() OVER (PARTITION BY user_id ORDER BY message_id) AS turn
    FROM streamed),
recents AS (
    SELECT q.request, earlier.trigger_id AS product_id, earlier.rating AS score
    FROM (SELECT request, user_id, unnest(range(turn - 20, turn + 1)) AS turn FROM requests) q
    JOIN requests earlier USING (user_id, turn)),
rated AS (FROM ratings)""",
    ONLINE_SCORING_CTE,
    select="""
SELECT request AS message_id, user_id, count(list_rank)::INT AS list_length,
       arg_min(product_id, list_rank) AS best_product_id, arg_min(score, list_rank) AS best_score
FROM requests LEFT JOIN online USING (request) GROUP BY ALL""",
)

STREAM_INGEST_RATINGS = build_statement(
    STREAMED_RATINGS_CTE, select=" SELECT * EXCLUDE (received_at) FROM streamed"
)

STREAM_DROP_REDELIVERIES = build_statement(
    STREAMED_RATINGS_CTE,
    select=" SELECT DISTINCT user_id, product_id, score, rated_at FROM streamed",
)

STREAM_RECENT_RATINGS = build_statement(
    COMPLETE_RATINGS_CTE,
    STREAMED_RATINGS_CTE,
    RATING_HISTORY_CTE,
    select=f" SELECT user_id, {RECENCY_RANK_EXPR} AS list_rank, product_id, score, rated_at FROM history QUALIFY list_rank <= 21",
)

STREAM_UPSERT_RATINGS = build_statement(
    COMPLETE_RATINGS_CTE,
    STREAMED_RATINGS_CTE,
    select="""
SELECT user_id, product_id, score, rated_at, message_id IS NOT NULL AS from_stream
FROM (FROM complete UNION ALL BY NAME FROM streamed)
QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY rated_at DESC, score DESC, from_stream) = 1""",
)

STREAM_STATIC_STATISTICS = build_statement(
    COMPLETE_RATINGS_CTE,
    STREAMED_RATINGS_CTE,
    RATING_HISTORY_CTE,
    select=f"""
SELECT product_id, {to_year_month("rated_at")} AS year_month, count(*) AS rating_count, min(mean) AS avg_score
FROM (SELECT *, avg(score) OVER (PARTITION BY product_id) AS mean FROM history) GROUP BY ALL""",
)

STREAM_HOURLY_HOT_PRODUCTS = build_statement(
    STREAMED_RATINGS_CTE,
    """
hourly AS (
    SELECT floor(rated_at / 3600)::BIGINT * 3600 AS hour_start, product_id, count(*) AS rating_count,
           avg(score) AS avg_score
    FROM streamed WHERE abs(rated_at - floor(epoch(received_at))) <= 3600 GROUP BY ALL)""",
    select="""
SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY rating_count DESC, product_id)::INT AS list_rank,
       product_id, rating_count, avg_score
FROM hourly QUALIFY list_rank <= 20""",
)

STREAM_MODEL_ERROR = build_statement(
    STREAMED_RATINGS_CTE,
    USER_VECTORS_CTE,
    PRODUCT_VECTORS_CTE,
    f"""
predicted AS (
    SELECT strftime(make_timestamp(epoch_us(received_at)), '%Y%m%d')::INT AS arrival_day, score,
           {PREDICTION_EXPR} AS prediction
    FROM streamed LEFT JOIN user_vectors USING (user_id) LEFT JOIN product_vectors USING (product_id))""",
    select="""
SELECT arrival_day, count(*) AS rating_count, count(prediction) AS scored_count,
       sqrt(avg((score - prediction) ^ 2)) AS rmse
FROM predicted GROUP BY ALL""",
)
