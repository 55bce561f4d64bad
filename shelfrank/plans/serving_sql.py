"""Reference SQL for the serving queries."""

from shelfrank.plans.shared_sql import (
    COMPLETE_RATINGS_CTE,
    CURRENT_LISTS_CTE,
    PRODUCT_VECTORS_CTE,
    REGISTERED_USERS_CTE,
    SIMILARITIES_CTE,
    STREAMED_RATINGS_CTE,
    TOP_PREDICTIONS_CTE,
    USER_VECTORS_CTE,
    explode_entries_outer,
    build_statement,
)

_AVERAGES_CTE = """
averages AS (SELECT product_id, count(*) AS rating_count, avg(score) AS avg_score FROM complete GROUP BY ALL)"""

COMPACT_SERVED_LISTS = build_statement(
    CURRENT_LISTS_CTE,
    select=f"""
SELECT user_id, place AS list_rank, list_id, e.product_id, e.score, superseded_lists
FROM {explode_entries_outer("current_lists")}""",
)

SERVED_LIST_AUDIT = build_statement(
    CURRENT_LISTS_CTE,
    """
judged AS (
    SELECT user_id,
           CASE WHEN place > min(place) OVER (PARTITION BY user_id, product_id) THEN 'repeated'
                WHEN NOT EXISTS (FROM products p WHERE p.product_id = s.product_id) THEN 'delisted'
                WHEN EXISTS (FROM ratings r WHERE r.user_id = s.user_id AND r.product_id = s.product_id) THEN 'rated'
                ELSE 'usable' END AS verdict
    FROM shown s)""",
    select="""
SELECT user_id, min(len(recommends))::INT AS entry_count, (entry_count - count(verdict))::INT AS broken_entries,
       count(*) FILTER (verdict = 'repeated')::INT AS repeated_entries,
       count(*) FILTER (verdict = 'delisted')::INT AS delisted_entries,
       count(*) FILTER (verdict = 'rated')::INT AS rated_entries,
       count(*) FILTER (verdict = 'usable')::INT AS usable_entries
FROM current_lists LEFT JOIN judged USING (user_id) GROUP BY user_id""",
)

COLD_START_RECOMMENDATIONS = build_statement(
    COMPLETE_RATINGS_CTE,
    REGISTERED_USERS_CTE,
    USER_VECTORS_CTE,
    _AVERAGES_CTE,
    """
offered AS (
    FROM (SELECT DISTINCT user_id FROM registered ANTI JOIN user_vectors USING (user_id)),
         (FROM averages SEMI JOIN products USING (product_id)))""",
    select="""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rating_count DESC, product_id)::INT AS list_rank,
       product_id, rating_count, avg_score
FROM offered ANTI JOIN ratings USING (user_id, product_id) QUALIFY list_rank <= 20""",
)

BLENDED_USER_RECOMMENDATIONS = build_statement(
    CURRENT_LISTS_CTE,
    USER_VECTORS_CTE,
    PRODUCT_VECTORS_CTE,
    TOP_PREDICTIONS_CTE,
    """
firsts AS (
    FROM (SELECT *, 'online' AS origin, 1 AS part FROM shown UNION ALL SELECT *, 'offline', 2 FROM top_predictions)
    QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY part, place) = 1)""",
    select="""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY part, place)::INT AS list_rank,
       product_id, origin, score
FROM firsts QUALIFY list_rank <= 20""",
)

RECOMMENDATION_FEED = build_statement(
    COMPLETE_RATINGS_CTE,
    CURRENT_LISTS_CTE,
    _AVERAGES_CTE,
    """
firsts AS (FROM shown QUALIFY place = min(place) OVER (PARTITION BY user_id, product_id)),
cards AS (
    FROM products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_name NULLS LAST, image_url NULLS LAST) = 1)""",
    select="""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place)::INT AS list_rank,
       product_id, score, product_name, image_url, avg_score
FROM firsts JOIN cards USING (product_id) LEFT JOIN averages USING (product_id)""",
)

RECOMMENDATION_REASONS = build_statement(
    COMPLETE_RATINGS_CTE,
    CURRENT_LISTS_CTE,
    SIMILARITIES_CTE,
    """
pairs AS (SELECT DISTINCT user_id, product_id FROM shown),
liked AS (SELECT DISTINCT user_id, product_id AS similar_id FROM complete WHERE score > 3),
reasons AS (
    FROM pairs JOIN sims USING (product_id) JOIN liked USING (user_id, similar_id)
    WHERE similarity > 0.4 AND similar_id != product_id)""",
    select="""
SELECT user_id, product_id, first(similar_id ORDER BY reasons.similarity DESC, similar_id) AS reason_id,
       max(reasons.similarity) AS similarity, count(similar_id) AS reason_count
FROM pairs LEFT JOIN reasons USING (user_id, product_id) GROUP BY user_id, product_id""",
)

SERVED_LIST_HIT_RATE = build_statement(
    CURRENT_LISTS_CTE,
    STREAMED_RATINGS_CTE,
    """
verdicts AS (SELECT user_id, product_id, bool_or(score > 3) AS is_liked FROM streamed GROUP BY ALL)""",
    select="""
SELECT place AS list_rank, count(*) AS shown_count, count(is_liked) AS rated_count,
       count(*) FILTER (is_liked) AS liked_count, rated_count / shown_count AS hit_rate
FROM (FROM shown SEMI JOIN streamed USING (user_id)) LEFT JOIN verdicts USING (user_id, product_id) GROUP BY place""",
)

RECOMMENDATION_EXPOSURE = build_statement(
    COMPLETE_RATINGS_CTE,
    CURRENT_LISTS_CTE,
    _AVERAGES_CTE,
    """
seen AS (
    SELECT product_id, bool_or(user_id IS NULL) AS in_catalog, count(DISTINCT user_id) AS user_count
    FROM (SELECT product_id, user_id FROM shown UNION ALL SELECT product_id, NULL FROM products) GROUP BY ALL)""",
    select="""
SELECT product_id, in_catalog, user_count, coalesce(rating_count, 0) AS rating_count,
       row_number() OVER by_exposure AS exposure_rank,
       sum(user_count) OVER by_exposure / nullif(sum(user_count) OVER (), 0) AS cumulative_share
FROM seen LEFT JOIN averages USING (product_id) WINDOW by_exposure AS (ORDER BY user_count DESC, product_id)""",
)
