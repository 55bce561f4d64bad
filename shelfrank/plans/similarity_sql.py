"""Reference SQL for the similarity queries."""

from shelfrank.plans.shared_sql import (
    COMPLETE_RATINGS_CTE,
    COSINES_CTE,
    PRODUCT_VECTORS_CTE,
    SIMILARITIES_CTE,
    entries,
    build_statement,
    trim,
)

_RANK_EXPR = "row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, similar_id)::INT"

PRODUCT_SIMILARITY_LISTS = build_statement(
    PRODUCT_VECTORS_CTE,
    COSINES_CTE,
    select=f" SELECT product_id, similar_id, {_RANK_EXPR} AS list_rank, similarity FROM cosines WHERE similarity > 0.4",
)

SIMILARITY_THRESHOLD_SWEEP = build_statement(
    PRODUCT_VECTORS_CTE,
    COSINES_CTE,
    """
thresholds AS (SELECT unnest([30, 40, 50, 60, 70, 80, 90]) AS threshold_pct),
lengths AS (
    SELECT threshold_pct, product_id, count(*) AS n
    FROM thresholds JOIN cosines ON similarity > threshold_pct / 100 GROUP BY ALL)""",
    select="""
SELECT threshold_pct, coalesce(sum(n), 0)::BIGINT AS pair_count, count(n) AS covered_products,
       coalesce(max(n), 0) AS longest_list
FROM thresholds LEFT JOIN lengths USING (threshold_pct) GROUP BY ALL""",
)

SIMILARITY_LONG = build_statement(SIMILARITIES_CTE, select=" SELECT * FROM sims")

PAIR_SIMILARITY = build_statement(
    COMPLETE_RATINGS_CTE,
    SIMILARITIES_CTE,
    """
steps AS (
    SELECT product_id, lead(product_id) OVER (PARTITION BY user_id ORDER BY rated_at, product_id) AS similar_id
    FROM complete QUALIFY similar_id != product_id)""",
    select="""
SELECT product_id, similar_id AS next_product_id, count(*) AS step_count, coalesce(similarity, 0) AS similarity
FROM steps LEFT JOIN sims USING (product_id, similar_id) GROUP BY ALL""",
)

ADD_NEW_PRODUCT_NEIGHBORS = build_statement(
    PRODUCT_VECTORS_CTE,
    COSINES_CTE,
    SIMILARITIES_CTE,
    """
added AS (
    FROM cosines WHERE similarity > 0.4 AND (product_id NOT IN (SELECT product_id FROM product_neighbors)
                                          OR similar_id NOT IN (SELECT product_id FROM product_neighbors))),
merged AS (
    SELECT *, true AS is_added FROM added
    UNION ALL
    SELECT *, false FROM (FROM sims SEMI JOIN added USING (product_id))
    ANTI JOIN added USING (product_id, similar_id))""",
    select=f" SELECT product_id, similar_id, {_RANK_EXPR} AS list_rank, similarity, is_added FROM merged",
)

NEIGHBOR_LIST_AUDIT = build_statement(
    SIMILARITIES_CTE,
    f"""
kept AS (
    SELECT product_id, e.product_id AS similar_id, e.score,
           e.score > lag(e.score) OVER (PARTITION BY product_id ORDER BY place) AS rises
    FROM {entries("product_neighbors")} WHERE e.product_id IS NOT NULL AND isfinite(e.score))""",
    select="""
SELECT n.product_id, min(len(recommends)) AS entry_count, entry_count - count(score) AS broken_entries,
       count(*) FILTER (k.similar_id = n.product_id) AS self_entries, count(*) FILTER (score <= 0.4) AS weak_entries,
       count(score) - count(DISTINCT k.similar_id) AS repeated_entries,
       count(DISTINCT k.similar_id) FILTER (similarity IS NULL) AS one_sided, count(*) FILTER (rises) = 0 AS is_sorted
FROM product_neighbors n LEFT JOIN kept k USING (product_id)
LEFT JOIN sims s ON s.product_id = k.similar_id AND s.similar_id = n.product_id
GROUP BY n.product_id""",
)

NEIGHBOR_DRIFT = build_statement(
    PRODUCT_VECTORS_CTE,
    COSINES_CTE,
    SIMILARITIES_CTE,
    f"""
earlier AS (
    SELECT product_id, similar_id, 1 AS in_old FROM sims
    WHERE similarity > 0.4 AND similar_id != product_id QUALIFY {_RANK_EXPR} <= 20),
later AS (SELECT product_id, similar_id, 1 AS in_new FROM cosines WHERE similarity > 0.4 QUALIFY {_RANK_EXPR} <= 20),
either AS (FROM earlier FULL JOIN later USING (product_id, similar_id))""",
    select="""
SELECT product_id, count(in_old)::INT AS old_count, count(in_new)::INT AS new_count,
       count(in_old + in_new)::INT AS shared_count, shared_count / nullif(count(similar_id), 0) AS jaccard
FROM (SELECT product_id FROM product_neighbors UNION SELECT product_id FROM product_factors)
LEFT JOIN either USING (product_id) GROUP BY product_id""",
)

PURGE_DELISTED_PRODUCTS = build_statement(
    f"""
kept AS (
    SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY place)::INT AS new_place,
           e.product_id AS similar_id, e.score AS similarity
    FROM {entries("product_neighbors")}
    WHERE isfinite(e.score) AND e.product_id IN (SELECT product_id FROM products))""",
    select="""
SELECT product_id, coalesce(new_place, 0) AS list_rank, similar_id, similarity
FROM (FROM product_neighbors SEMI JOIN products USING (product_id)) LEFT JOIN kept USING (product_id)""",
)

SIMILAR_PRODUCT_GROUPS = build_statement(
    SIMILARITIES_CTE,
    """
strong AS (SELECT product_id AS a, similar_id AS b FROM sims WHERE similarity > 0.8),
links AS (SELECT DISTINCT * FROM (FROM strong UNION ALL SELECT b, a FROM strong)),
nodes AS (SELECT DISTINCT * FROM (SELECT a AS node FROM links UNION ALL SELECT product_id FROM product_neighbors)),
reached (node, origin) AS (
    SELECT node, node FROM nodes UNION SELECT b, origin FROM reached JOIN links ON a = node WHERE origin < b),
members AS (SELECT node AS product_id, min(origin) AS group_id FROM reached GROUP BY node)""",
    select=" SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM members",
)

_ROUNDED_RANK_EXPR = "row_number() OVER (PARTITION BY product_id ORDER BY round(similarity, 9) DESC, similar_id)::INT"

ALSO_LIKED_PRODUCTS = build_statement(
    COMPLETE_RATINGS_CTE,
    """
fans AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT product_id, user_id FROM complete WHERE score > 3)),
pairs AS (
    SELECT a.product_id, b.product_id AS similar_id, count(*) AS shared_fans, count(*) / sqrt(a.n * b.n) AS similarity
    FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.product_id != b.product_id
    GROUP BY a.product_id, b.product_id, a.n, b.n)""",
    select=f"""
SELECT product_id, {_ROUNDED_RANK_EXPR} AS list_rank, similar_id, shared_fans, similarity
FROM pairs QUALIFY list_rank <= 20""",
)

CATALOG_SIMILAR_PRODUCTS = build_statement(
    f"""
pieces AS (
    SELECT product_id, 'category' AS kind, unnest(string_split(categories, '|')) AS piece FROM products
    UNION ALL SELECT product_id, 'word', unnest(string_split(product_name, ' ')) FROM products),
terms AS (SELECT DISTINCT product_id, kind, {trim("piece")} AS term FROM pieces WHERE term != ''),
weights AS (
    SELECT *, ln((SELECT count(DISTINCT product_id) FROM products) / count(*) OVER (PARTITION BY kind, term)) AS w
    FROM terms QUALIFY w > 0),
units AS (SELECT *, w / sqrt(sum(w * w) OVER (PARTITION BY product_id)) AS unit FROM weights),
pairs AS (
    SELECT a.product_id, b.product_id AS similar_id, sum(a.unit * b.unit) AS similarity
    FROM units a JOIN units b USING (kind, term) WHERE a.product_id != b.product_id GROUP BY ALL)""",
    select=f"""
SELECT product_id, {_ROUNDED_RANK_EXPR} AS list_rank, similar_id, similarity FROM pairs QUALIFY list_rank <= 20""",
)
