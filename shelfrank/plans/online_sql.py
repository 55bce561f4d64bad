"""Reference SQL for the batch queries that run online scoring."""

from shelfrank.plans.shared_sql import (
    RECENCY_RANK_EXPR,
    COMPLETE_RATINGS_CTE,
    COSINES_CTE,
    ONLINE_SCORING_CTE,
    PRODUCT_VECTORS_CTE,
    SIMILARITIES_CTE,
    STREAMED_RATINGS_CTE,
    parse_decimal,
    pieces,
    build_statement,
    trim,
    whole,
)

CACHED_RECENT_RATINGS = build_statement(
    """
cached AS (
    SELECT try_cast(cache_key[8:] AS BIGINT) AS user_id, unnest(entries) AS entry,
           generate_subscripts(entries, 1)::INT AS list_rank
    FROM recent_lists WHERE regexp_full_match(cache_key, 'userId:(0|-?[1-9][0-9]*)'))""",
    select=f"""
SELECT user_id, list_rank, {whole(trim("f[1]"))} AS product_id, {parse_decimal("f[2]")} AS score
FROM {pieces("cached", "entry", ":")}
WHERE list_rank <= 21 AND user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL""",
)

RECENT_RATINGS = build_statement(
    COMPLETE_RATINGS_CTE,
    select=f" SELECT user_id, {RECENCY_RANK_EXPR} AS list_rank, product_id, score, rated_at FROM complete QUALIFY list_rank <= 21",
)

UNRATED_SIMILAR_PRODUCTS = build_statement(
    STREAMED_RATINGS_CTE,
    SIMILARITIES_CTE,
    """
offered AS (
    SELECT DISTINCT user_id, sims.product_id AS trigger_id, similar_id AS product_id, similarity
    FROM streamed JOIN sims USING (product_id))""",
    select="""
SELECT user_id, trigger_id,
       row_number() OVER (PARTITION BY user_id, trigger_id ORDER BY similarity DESC, product_id)::INT AS list_rank,
       product_id, similarity
FROM offered ANTI JOIN ratings USING (user_id, product_id) QUALIFY list_rank <= 20""",
)

_RECENT_RATINGS_CTE = f"""
recents AS (SELECT *, user_id AS request, {RECENCY_RANK_EXPR} AS age FROM complete QUALIFY age <= 21),
requests AS (SELECT request, user_id, product_id AS trigger_id FROM recents WHERE age = 1),
rated AS (FROM ratings)"""
_SCORES_SELECT = " SELECT request AS user_id, list_rank, product_id, score, good_count, bad_count FROM online"

ONLINE_SCORES_BACKFILL = build_statement(
    COMPLETE_RATINGS_CTE,
    SIMILARITIES_CTE,
    _RECENT_RATINGS_CTE,
    ONLINE_SCORING_CTE,
    select=_SCORES_SELECT,
)

ONLINE_SCORES_FROM_VECTORS = build_statement(
    COMPLETE_RATINGS_CTE,
    PRODUCT_VECTORS_CTE,
    COSINES_CTE,
    " sims AS MATERIALIZED (FROM cosines WHERE similarity > 0.4)",
    _RECENT_RATINGS_CTE,
    ONLINE_SCORING_CTE,
    select=_SCORES_SELECT,
)

ONLINE_REPLAY_BACKTEST = build_statement(
    COMPLETE_RATINGS_CTE,
    SIMILARITIES_CTE,
    f"""
aged AS (SELECT *, user_id AS request, {RECENCY_RANK_EXPR} AS age FROM (SELECT DISTINCT * FROM complete)),
recents AS (FROM aged WHERE age BETWEEN 2 AND 22),
requests AS (SELECT request, user_id, product_id AS trigger_id FROM aged WHERE age = 2),
rated AS (FROM aged WHERE age > 1),
held_out AS (SELECT request, product_id AS held_out_id FROM aged WHERE age = 1)""",
    ONLINE_SCORING_CTE,
    select="""
SELECT user_id, held_out_id, count(list_rank)::INT AS list_length,
       min(list_rank) FILTER (product_id = held_out_id) AS hit_rank
FROM requests JOIN held_out USING (request) LEFT JOIN online USING (request) GROUP BY user_id, held_out_id""",
)

NEIGHBOR_RATING_PREDICTIONS = build_statement(
    COMPLETE_RATINGS_CTE,
    STREAMED_RATINGS_CTE,
    SIMILARITIES_CTE,
    """
supporters AS (
    SELECT message_id, similarity, r.score AS rating
    FROM streamed m JOIN sims s USING (product_id)
    JOIN complete r ON r.user_id = m.user_id AND r.product_id = similar_id
    WHERE similarity > 0.4 AND similar_id != s.product_id)""",
    select="""
SELECT message_id, user_id, product_id, score, count(rating) AS support_count,
       sum(similarity * rating) / sum(similarity) AS prediction
FROM streamed LEFT JOIN supporters USING (message_id) GROUP BY ALL""",
)
