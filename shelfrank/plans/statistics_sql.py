"""Reference SQL for the statistics queries."""

from shelfrank.plans.shared_sql import (
    COMPLETE_RATINGS_CTE,
    DELIVERED_RATINGS_CTE,
    to_year_month,
    build_statement,
    trim,
)

_MONTHLY_COUNTS_CTE = f"""
monthly AS (
    SELECT product_id, {to_year_month("rated_at")} AS year_month, count(*) AS rating_count FROM complete GROUP BY ALL)"""

_AVERAGES_CTE = """
averages AS (SELECT product_id, count(*) AS rating_count, avg(score) AS avg_score FROM complete GROUP BY ALL)"""

_CATEGORIES_CTE = f"""
memberships AS (
    SELECT DISTINCT product_id, {trim("piece")} AS category
    FROM (SELECT product_id, unnest(string_split(categories, '|')) AS piece FROM products) WHERE category != '')"""

STATIC_STATISTICS = build_statement(
    COMPLETE_RATINGS_CTE,
    _MONTHLY_COUNTS_CTE,
    _AVERAGES_CTE,
    select=" SELECT monthly.*, avg_score FROM monthly JOIN averages USING (product_id)",
)

INCREMENTAL_STATIC_STATISTICS = build_statement(
    COMPLETE_RATINGS_CTE,
    DELIVERED_RATINGS_CTE,
    """
together AS (
    SELECT *, avg(score) OVER (PARTITION BY product_id) AS mean
    FROM (FROM complete UNION ALL BY NAME FROM delivered))""",
    select=f"""
SELECT product_id, {to_year_month("rated_at")} AS year_month, count(*) AS rating_count, count(line_id) AS added_count,
       min(mean) AS avg_score
FROM together GROUP BY ALL""",
)

MONTHLY_HOT_PRODUCTS = build_statement(
    COMPLETE_RATINGS_CTE,
    """
monthly AS (
    SELECT product_id, strftime(timezone('Asia/Shanghai', to_timestamp(rated_at)), '%Y%m')::INT AS year_month,
           count(*) AS rating_count
    FROM complete GROUP BY ALL)""",
    select="""
SELECT *, row_number() OVER (ORDER BY year_month DESC, rating_count DESC, product_id) AS overall_rank FROM monthly""",
)

AVERAGE_SCORE_RANKING = build_statement(
    COMPLETE_RATINGS_CTE,
    _AVERAGES_CTE,
    select=" SELECT *, row_number() OVER (ORDER BY round(avg_score, 9) DESC, product_id) AS overall_rank FROM averages",
)

CATEGORY_MONTHLY_TOP_PRODUCTS = build_statement(
    COMPLETE_RATINGS_CTE,
    _MONTHLY_COUNTS_CTE,
    _CATEGORIES_CTE,
    select="""
SELECT category, year_month,
       row_number() OVER (PARTITION BY category, year_month ORDER BY rating_count DESC, product_id)::INT AS list_rank,
       product_id, rating_count,
       rating_count / sum(rating_count) OVER (PARTITION BY category, year_month) AS category_share
FROM monthly JOIN memberships USING (product_id) QUALIFY list_rank <= 20""",
)

CATEGORY_BEST_RATED = build_statement(
    COMPLETE_RATINGS_CTE,
    _AVERAGES_CTE,
    _CATEGORIES_CTE,
    """
overall AS (
    SELECT category, avg(score) AS category_avg_score
    FROM complete JOIN memberships USING (product_id) GROUP BY ALL)""",
    select="""
SELECT category,
       row_number() OVER (
           PARTITION BY category ORDER BY round(avg_score, 9) DESC, rating_count DESC, product_id)::INT AS list_rank,
       product_id, avg_score, rating_count, category_avg_score
FROM averages JOIN memberships USING (product_id) JOIN overall USING (category) QUALIFY list_rank <= 20""",
)

TRENDING_PRODUCTS = build_statement(
    COMPLETE_RATINGS_CTE,
    _MONTHLY_COUNTS_CTE,
    """
counted AS (SELECT *, year_month // 100 * 12 + year_month % 100 AS month_number FROM monthly),
gains AS (
    SELECT m.year_month, m.product_id, m.rating_count, coalesce(p.rating_count, 0) AS previous_count,
           m.rating_count - previous_count AS gain
    FROM counted m LEFT JOIN counted p ON p.product_id = m.product_id AND p.month_number = m.month_number - 1)""",
    select="""
SELECT year_month, row_number() OVER (PARTITION BY year_month ORDER BY gain DESC, product_id)::INT AS list_rank,
       product_id, rating_count, previous_count, gain
FROM gains WHERE gain > 0 QUALIFY list_rank <= 20""",
)

RATING_MATRIX_PROFILE = build_statement(
    COMPLETE_RATINGS_CTE,
    select="""
SELECT 'user' AS kind, user_id AS entity_id, count(*) AS rating_count, count(DISTINCT product_id) AS partner_count,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM complete GROUP BY user_id
UNION ALL
SELECT 'product', product_id, count(*), count(DISTINCT user_id), min(rated_at), max(rated_at)
FROM complete GROUP BY product_id""",
)
