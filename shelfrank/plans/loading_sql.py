"""Reference SQL for the loading queries."""

from shelfrank.plans.shared_sql import (
    COMPLETE_RATINGS_CTE,
    COSINES_CTE,
    DELIVERED_RATINGS_CTE,
    PRODUCT_VECTORS_CTE,
    REGISTERED_USERS_CTE,
    STREAMED_RATINGS_CTE,
    TOP_PREDICTIONS_CTE,
    USER_VECTORS_CTE,
    parse_decimal,
    explode_entries_outer,
    to_year_month,
    pieces,
    build_statement,
    trim,
    whole,
)

_DELIVERED_PRODUCTS_CTE = f"""
delivered_products AS (
    SELECT line_id, {whole("f[1]")} AS product_id, {trim("f[2]")} AS product_name,
           {trim("f[8]")} AS image_url, {trim("f[4]")} AS categories
    FROM {pieces("product_lines", "raw_line", "^")} WHERE len(f) >= 8 AND product_id IS NOT NULL)"""

LOAD_COLLECTIONS = build_statement(
    _DELIVERED_PRODUCTS_CTE,
    DELIVERED_RATINGS_CTE,
    REGISTERED_USERS_CTE,
    select="""
SELECT collection_name, lines_read, rows_loaded, lines_read - rows_loaded AS lines_rejected, distinct_keys FROM (
    SELECT 'products', (SELECT count(*) FROM product_lines), count(*), count(DISTINCT product_id)
    FROM delivered_products
    UNION ALL
    SELECT 'ratings', (SELECT count(*) FROM rating_lines), count(*), count(DISTINCT (user_id, product_id))
    FROM delivered
    UNION ALL
    SELECT 'users', (SELECT count(*) FROM user_lines), count(*), count(DISTINCT user_id) FROM registered
) AS figures (collection_name, lines_read, rows_loaded, distinct_keys)""",
)

LOAD_PRODUCTS = build_statement(
    _DELIVERED_PRODUCTS_CTE,
    select=" SELECT * EXCLUDE (line_id) FROM delivered_products",
)

LOAD_RATINGS = build_statement(
    DELIVERED_RATINGS_CTE, select=" SELECT * EXCLUDE (line_id) FROM delivered"
)

LOAD_USERS = build_statement(REGISTERED_USERS_CTE, select=" SELECT * FROM registered")

QUARANTINE_REJECTED_LINES = build_statement(
    f"""
checked AS (
    SELECT 'product_lines' AS source_table, line_id, raw_line, len(f) < 8 AS is_short,
           CASE WHEN {whole("f[1]")} IS NULL THEN 1 END AS bad_field
    FROM {pieces("product_lines", "raw_line", "^")}
    UNION ALL
    SELECT 'user_lines', line_id, NULL, len(f) < 3, CASE WHEN {whole("f[1]")} IS NULL THEN 1 END
    FROM {pieces("user_lines", "raw_line", " ")}
    UNION ALL
    SELECT 'rating_lines', line_id, raw_line, len(f) < 4,
           CASE WHEN {whole("f[1]")} IS NULL THEN 1 WHEN {whole("f[2]")} IS NULL THEN 2
                WHEN {parse_decimal("f[3]")} IS NULL THEN 3 WHEN {whole("f[4]", "INT")} IS NULL THEN 4 END
    FROM {pieces("rating_lines", "raw_line", " ")})""",
    select="""
SELECT source_table, line_id,
       CASE WHEN is_short THEN 'too_few_fields' ELSE ['bad_id', 'bad_id', 'bad_score', 'bad_seconds'][bad_field] END
           AS reason,
       CASE WHEN NOT is_short THEN bad_field END AS field_number, raw_line
FROM checked WHERE is_short OR bad_field IS NOT NULL""",
)

COLLECTION_DOCUMENT_ROUNDTRIP = f"""
SELECT product_id, place AS list_rank, e.product_id AS similar_id, e.score
FROM {explode_entries_outer("product_neighbors")}"""

EXPORT_SHOP_COLLECTIONS = build_statement(
    _DELIVERED_PRODUCTS_CTE,
    DELIVERED_RATINGS_CTE,
    REGISTERED_USERS_CTE,
    USER_VECTORS_CTE,
    PRODUCT_VECTORS_CTE,
    TOP_PREDICTIONS_CTE,
    COSINES_CTE,
    select=f"""
SELECT collection_name, row_count, row_count AS document_count, 0::BIGINT AS unmatched_count FROM (
    SELECT 'Product', count(*) FROM delivered_products
    UNION ALL SELECT 'Rating', count(*) FROM delivered
    UNION ALL SELECT 'User', count(*) FROM registered
    UNION ALL SELECT 'RecentlyHotProducts', count(DISTINCT (product_id, {to_year_month("rated_at")})) FROM delivered
    UNION ALL SELECT 'AverageRateProducts', count(DISTINCT product_id) FROM delivered
    UNION ALL SELECT 'OfflineUserRecommends', count(DISTINCT user_id) FROM predictions
    UNION ALL SELECT 'ProductRecommends', count(DISTINCT product_id) FROM cosines WHERE similarity > 0.4
) AS figures (collection_name, row_count)""",
)

MERGE_RATING_DELIVERY = build_statement(
    COMPLETE_RATINGS_CTE,
    DELIVERED_RATINGS_CTE,
    """
winners AS (
    SELECT user_id, product_id, max({rated_at: rated_at, score: score}) AS winner,
           max({rated_at: rated_at, score: score}) FILTER (line_id IS NULL) AS stored_winner
    FROM (FROM complete UNION ALL BY NAME FROM delivered) GROUP BY ALL)""",
    select="""
SELECT user_id, product_id, winner.score, winner.rated_at,
       CASE WHEN stored_winner IS NULL THEN 'inserted' WHEN winner != stored_winner THEN 'updated' ELSE 'unchanged' END
           AS change_kind
FROM winners""",
)

MERGE_PRODUCT_DELIVERY = build_statement(
    _DELIVERED_PRODUCTS_CTE,
    """
kept AS (
    SELECT product_id, [product_name, image_url, categories] AS earlier FROM products
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY product_name NULLS LAST, image_url NULLS LAST, categories NULLS LAST) = 1),
arrived AS (
    SELECT product_id, arg_max([product_name, image_url, categories], line_id) AS later
    FROM delivered_products GROUP BY ALL),
merged AS (SELECT *, coalesce(later, earlier) AS texts FROM kept FULL JOIN arrived USING (product_id))""",
    select="""
SELECT product_id, texts[1] AS product_name, texts[2] AS image_url, texts[3] AS categories,
       CASE WHEN earlier IS NULL THEN 'inserted' WHEN texts IS DISTINCT FROM earlier THEN 'updated' ELSE 'unchanged' END
           AS change_kind
FROM merged""",
)

RATING_INTEGRITY_AUDIT = build_statement(
    REGISTERED_USERS_CTE,
    select="""
SELECT 'all_rows' AS check_name, count(*) AS row_count FROM ratings
UNION ALL SELECT 'null_field', count(*) FROM ratings
    WHERE user_id IS NULL OR product_id IS NULL OR score IS NULL OR rated_at IS NULL
UNION ALL SELECT 'non_finite_score', count(*) FROM ratings WHERE NOT isfinite(score)
UNION ALL SELECT 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) FROM ratings
UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, product_id)) FROM ratings
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
UNION ALL SELECT 'unknown_product', count(product_id) FROM ratings ANTI JOIN products USING (product_id)
UNION ALL SELECT 'unknown_user', count(user_id) FROM ratings ANTI JOIN registered USING (user_id)""",
)

RATINGS_BY_PRODUCT = build_statement(
    STREAMED_RATINGS_CTE,
    select="""
SELECT product_id, user_id, score, rated_at, count(r.product_id) OVER (PARTITION BY q.product_id) AS match_count
FROM (SELECT DISTINCT product_id FROM streamed) q LEFT JOIN ratings r USING (product_id)""",
)
