"""Shared common table expressions (CTEs) and helpers for the reference SQL, in DuckDB's dialect.

The statements expect the input tables to be registered as views. They favour readability and
correctness over performance, and share no code with the Spark operators.
"""


def build_statement(*ctes: str, select: str) -> str:
    """Build a SQL statement from CTEs and the final ``select``."""
    return "WITH RECURSIVE " + ",".join(ctes) + select


def trim(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def whole(expr: str, sql_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {sql_type}) END"


def parse_decimal(expr: str) -> str:
    cast_expr = f"try_cast({trim(expr)} AS DOUBLE)"
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({trim(expr)}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def to_year_month(epoch_seconds: str) -> str:
    return f"strftime(make_timestamp({epoch_seconds}::BIGINT * 1000000), '%Y%m')::INT"


def pieces(table: str, column: str, separator: str) -> str:
    """Build a subquery that splits ``column`` on ``separator`` and adds the fields as list column ``f``."""
    return f"(SELECT *, string_split(rtrim({column}, '{separator}'), '{separator}') AS f FROM {table})"


def entries(table: str) -> str:
    """Build a subquery that explodes ``recommends`` into entries ``e`` with 1-based position ``place``."""
    return f"(SELECT *, unnest(recommends) AS e, generate_subscripts(recommends, 1)::INT AS place FROM {table})"


def explode_entries_outer(table: str) -> str:
    """Build the same subquery as ``entries``, plus a row with ``place`` 0 for each empty list."""
    return f"(FROM {entries(table)} UNION ALL SELECT *, NULL, 0 FROM {table} WHERE len(recommends) = 0)"


def _build_ratings_cte(name: str, source: str, passthrough_columns: str) -> str:
    return f"""
{name} AS (
    SELECT {passthrough_columns}, {whole("f[1]")} AS user_id, {whole("f[2]")} AS product_id,
           {parse_decimal("f[3]")} AS score, {whole("f[4]", "INT")} AS rated_at
    FROM {source}
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL AND rated_at IS NOT NULL)"""


def _vectors(entity: str) -> str:
    return f"""
{entity}_vectors AS MATERIALIZED (
    SELECT {entity}_id, features::DOUBLE[] AS {entity}_vector FROM {entity}_factors
    WHERE len(features) = 50 AND len([x FOR x IN features IF isfinite(x)]) = 50)"""


COMPLETE_RATINGS_CTE = """
complete AS (
    FROM ratings WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND rated_at IS NOT NULL AND isfinite(score))"""

DELIVERED_RATINGS_CTE = _build_ratings_cte(
    "delivered", pieces("rating_lines", "raw_line", " "), "line_id"
)

STREAMED_RATINGS_CTE = _build_ratings_cte(
    "streamed", pieces("rating_messages", "payload", "|"), "message_id, received_at"
)

RATING_HISTORY_CTE = """
history AS (FROM complete UNION ALL SELECT user_id, product_id, score, rated_at FROM streamed)"""

REGISTERED_USERS_CTE = f"""
registered AS (
    SELECT {whole("f[1]")} AS user_id, {trim("f[2]")} AS username, {trim("f[3]")} AS password
    FROM {pieces("user_lines", "raw_line", " ")} WHERE len(f) >= 3 AND user_id IS NOT NULL)"""

USER_VECTORS_CTE = _vectors("user")
PRODUCT_VECTORS_CTE = _vectors("product")
PREDICTION_EXPR = "list_inner_product(user_vector, product_vector)"

TOP_PREDICTIONS_CTE = f"""
predictions AS (
    SELECT user_id, product_id, {PREDICTION_EXPR} AS score FROM user_vectors, product_vectors WHERE score > 0),
top_predictions AS (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, product_id)::INT AS list_rank,
           product_id, score
    FROM predictions QUALIFY list_rank <= 20)"""

COSINES_CTE = """
directed AS MATERIALIZED (FROM product_vectors WHERE len([x FOR x IN product_vector IF x != 0]) > 0),
cosines AS (
    SELECT a.product_id, b.product_id AS similar_id,
           round(list_cosine_similarity(a.product_vector, b.product_vector), 9) AS similarity
    FROM directed a JOIN directed b ON a.product_id != b.product_id)"""

SIMILARITIES_CTE = f"""
sims AS (
    SELECT product_id, e.product_id AS similar_id, arg_max(e.score, place) AS similarity
    FROM {entries("product_neighbors")} WHERE e.product_id IS NOT NULL AND isfinite(e.score) GROUP BY ALL)"""

CURRENT_LISTS_CTE = f"""
current_lists AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) - 1 AS superseded_lists FROM served_lists
    QUALIFY list_id = max(list_id) OVER (PARTITION BY user_id)),
shown AS (
    SELECT user_id, place, e.product_id, e.score FROM {entries("current_lists")}
    WHERE e.product_id IS NOT NULL AND isfinite(e.score))"""

RECENCY_RANK_EXPR = "row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, product_id DESC, score DESC)::INT"

# Requires the CTEs sims, requests (request, user_id, trigger_id), rated (user_id, product_id) and
# recents (request, product_id, score).
ONLINE_SCORING_CTE = """
candidates AS (
    SELECT request, similar_id AS product_id
    FROM requests q JOIN sims ON sims.product_id = trigger_id
    WHERE NOT EXISTS (FROM rated r WHERE r.user_id = q.user_id AND r.product_id = similar_id)
    QUALIFY row_number() OVER (PARTITION BY request ORDER BY similarity DESC, similar_id) <= 20),
supported AS (
    SELECT c.request, c.product_id, avg(similarity * r.score) AS affinity,
           count(*) FILTER (r.score > 3)::INT AS good_count, count(*) FILTER (r.score <= 3)::INT AS bad_count
    FROM candidates c JOIN recents r USING (request)
    JOIN sims ON sims.product_id = c.product_id AND similar_id = r.product_id AND similarity > 0.4
    GROUP BY ALL),
priorities AS (
    SELECT *, affinity + log10(greatest(good_count, 1)) - log10(greatest(bad_count, 1)) AS score FROM supported),
online AS (
    SELECT *, row_number() OVER (PARTITION BY request ORDER BY round(score, 9) DESC, product_id)::INT AS list_rank
    FROM priorities)"""
