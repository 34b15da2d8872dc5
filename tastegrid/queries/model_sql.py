"""DuckDB reference SQL for the queries in ``tastegrid.queries.model`` that compute exact sums."""

from tastegrid.queries.shared_sql import (
    EVENTS,
    RATED,
    RATED_IDS,
    VALID_VECTOR_FILTER,
    VECTORS,
)

SCORED = f"""{RATED}, {VECTORS},
scored AS (
    SELECT *, list_dot_product(p, q) AS prediction, rating - prediction AS residual
    FROM rated JOIN users USING (user_id) JOIN items USING (item_id)
)"""

SCORE_OBSERVED_RATINGS = (
    f"WITH {SCORED} SELECT user_id, item_id, rating, prediction, residual FROM scored"
)

MODEL_COST = f"""
WITH {SCORED},
terms AS (
    SELECT count(*) AS n_scored, coalesce(sum(residual * residual), 0) AS squared_error,
        (SELECT coalesce(sum(list_dot_product(p, p)), 0) FROM users) AS user_norm,
        (SELECT coalesce(sum(list_dot_product(q, q)), 0) FROM items) AS item_norm
    FROM scored
)
SELECT *, squared_error + 0.1 * (user_norm + item_norm) AS cost FROM terms
"""

MODEL_HEALTH = f"""
WITH {RATED}, {RATED_IDS},
vectors AS (
    SELECT 'user' AS side, user_id AS id, features FROM user_factors UNION ALL SELECT 'item', * FROM item_factors
),
statuses AS (
    SELECT side, id,
        CASE
            WHEN features IS NULL THEN 'null_vector'
            WHEN len(features) <> 50 THEN 'wrong_length'
            WHEN NOT ({VALID_VECTOR_FILTER}) THEN 'not_finite'
            WHEN len([x FOR x IN features IF x <> 0]) = 0 THEN 'all_zero'
            ELSE 'ok'
        END AS found
    FROM vectors
)
SELECT side, coalesce(found, 'missing') AS status, count(*) AS n_ids, count(*) FILTER (n IS NULL) AS n_unrated,
    coalesce(sum(n), 0)::BIGINT AS n_ratings
FROM statuses FULL JOIN rated_ids USING (side, id) GROUP BY ALL
"""

ITEM_GRADIENT_NORMS = f"""
WITH {SCORED},
terms AS (
    SELECT item_id, unnest(range(50)) AS factor, -residual * unnest(p) AS term FROM scored
    UNION ALL SELECT item_id, unnest(range(50)), unnest(q) FROM items
),
gradients AS (SELECT item_id, count(*) - 1 AS n, 2 * sum(term) AS slope FROM terms GROUP BY item_id, factor)
SELECT item_id, max(n) AS n_ratings, sqrt(sum(slope * slope)) AS gradient_norm FROM gradients GROUP BY item_id
"""

ERROR_BY_ACTIVITY = f"""
WITH {RATED}, {RATED_IDS}, {EVENTS}, {VECTORS},
bands AS (SELECT side, id, pow(10, length(n::VARCHAR) - 1)::BIGINT AS band FROM rated_ids),
scored AS (
    SELECT
        coalesce((SELECT band FROM bands WHERE side = 'user' AND id = user_id), 0) AS user_band,
        coalesce((SELECT band FROM bands WHERE side = 'item' AND id = item_id), 0) AS item_band,
        rating - list_dot_product(p, q) AS residual
    FROM feed_events LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
)
SELECT user_band, item_band, count(*) AS n_events, count(residual) AS n_scored, avg(residual) AS mean_residual,
    sqrt(avg(residual * residual)) AS rmse
FROM scored GROUP BY ALL
"""
