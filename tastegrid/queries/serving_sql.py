"""DuckDB SQL that computes exact results for the queries in ``tastegrid.queries.serving``.

Top-k lists are computed by brute-force scoring of every pair, which is only suitable for small test tables.
"""

from tastegrid.queries.shared_sql import EVENTS, RATED, VECTORS

CANDIDATES = f"""{RATED}, {VECTORS},
candidates AS (
    SELECT user_id, item_id, list_dot_product(p, q) AS score FROM users, items
    WHERE NOT EXISTS (SELECT 1 FROM rated WHERE rated.user_id = users.user_id AND rated.item_id = items.item_id)
)"""

RANKED = f"""{CANDIDATES},
ranked AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS position,
        item_id, score
    FROM candidates
)"""

PREDICT_REQUESTED_PAIRS = f"""
WITH {RATED}, {VECTORS},
means AS (SELECT item_id, avg(rating) AS item_mean FROM rated GROUP BY item_id)
SELECT request_id, coalesce(list_dot_product(p, q), item_mean, (SELECT avg(rating) FROM rated)) AS prediction,
    CASE
        WHEN p IS NOT NULL AND q IS NOT NULL THEN 'model'
        WHEN item_mean IS NOT NULL THEN 'item_mean'
        ELSE 'global_mean'
    END AS source
FROM score_requests LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id) LEFT JOIN means USING (item_id)
"""

RANK_REQUESTED_ITEMS = f"""
WITH {VECTORS},
pairs AS (SELECT DISTINCT user_id, item_id FROM score_requests WHERE user_id IS NOT NULL AND item_id IS NOT NULL)
SELECT user_id, item_id, list_dot_product(p, q) AS score,
    row_number() OVER (PARTITION BY user_id ORDER BY score DESC NULLS LAST, item_id)::INT AS position
FROM pairs LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
"""

RECOMMEND_TOP_ITEMS = f"WITH {RANKED} SELECT * FROM ranked WHERE position <= 10"

RECOMMEND_TOP_USERS = f"""
WITH {CANDIDATES}
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id)::INT AS position, user_id, score
FROM candidates QUALIFY position <= 100
"""

SIMILAR_ITEMS = f"""
WITH {VECTORS},
pointing AS (SELECT * FROM items WHERE len([x FOR x IN q IF x <> 0]) > 0),
pairs AS (
    SELECT own.item_id, other.item_id AS similar_item_id, list_cosine_similarity(own.q, other.q) AS similarity
    FROM pointing own JOIN pointing other ON own.item_id <> other.item_id
)
SELECT item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, similar_item_id)::INT AS position,
    similar_item_id, similarity
FROM pairs QUALIFY position <= 10
"""

RECOMMENDATION_EXPOSURE = f"""
WITH {RANKED},
counts AS (
    SELECT item_id,
        (SELECT count(DISTINCT user_id) FROM rated WHERE rated.item_id = items.item_id) AS n_raters,
        (SELECT count(*) FROM ranked WHERE ranked.item_id = items.item_id AND position <= 10) AS n_recommended,
        (SELECT count(*) FROM ranked WHERE ranked.item_id = items.item_id AND position = 1) AS n_first
    FROM items
)
SELECT *, n_recommended / nullif(sum(n_recommended) OVER (), 0) AS share FROM counts
"""

RANKING_QUALITY = f"""
WITH {RANKED}, {EVENTS},
relevant AS (
    SELECT user_id, position, row_number() OVER (PARTITION BY user_id ORDER BY position) AS best_position
    FROM ranked SEMI JOIN (SELECT * FROM feed_events WHERE rating >= 4) USING (user_id, item_id)
),
per_user AS (
    SELECT k, user_id, count(*) AS n_relevant, count(*) FILTER (position <= k) AS hits,
        sum(if(position <= k, 1 / log2(position + 1), 0)) AS gain,
        sum(if(best_position <= k, 1 / log2(best_position + 1), 0)) AS best_gain
    FROM (SELECT *, unnest([5, 10, 20]) AS k FROM relevant) GROUP BY k, user_id
)
SELECT k, count(user_id) AS n_users, avg(hits / k) AS mean_precision, avg(hits / n_relevant) AS mean_recall,
    avg(gain / best_gain) AS mean_ndcg
FROM (SELECT unnest([5, 10, 20]) AS k) LEFT JOIN per_user USING (k) GROUP BY k
"""
