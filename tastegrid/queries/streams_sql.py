"""DuckDB SQL equivalents of the final tables produced by ``tastegrid.queries.streams``."""

from tastegrid.queries.shared_sql import COST_STEPS, EVENTS, VECTORS

LATEST_RATINGS = f"""
WITH {EVENTS}
SELECT user_id, item_id, rating, event_id, count(*) OVER (PARTITION BY user_id, item_id) AS n_events FROM feed_events
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY coalesce(rated_at, received_at) DESC, event_id DESC
) = 1
"""

DAILY_ITEM_RATINGS = f"""
WITH {EVENTS}
SELECT item_id, coalesce(rated_at, received_at)::DATE AS rated_on, count(*) AS n_ratings, avg(rating) AS mean_rating,
    count(*) FILTER (received_at > rated_at + INTERVAL 24 HOUR) AS n_late
FROM feed_events GROUP BY ALL
"""

REQUEST_ANSWERS = f"""
WITH {VECTORS}
SELECT request_id,
    CASE
        WHEN user_id IS NULL OR item_id IS NULL THEN 'invalid'
        WHEN p IS NULL THEN 'no_user_vector'
        WHEN q IS NULL THEN 'no_item_vector'
        ELSE 'ok'
    END AS status,
    list_dot_product(p, q) AS prediction
FROM score_requests LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
"""

DAILY_MODEL_ERROR = f"""
WITH {EVENTS}, {VECTORS},
scored AS (
    SELECT received_at::DATE AS received_on, rating - list_dot_product(p, q) AS residual
    FROM feed_events LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
)
SELECT received_on, count(*) AS n_events, count(residual) AS n_scored, avg(residual) AS mean_residual,
    sqrt(avg(residual * residual)) AS rmse
FROM scored GROUP BY received_on
"""

REQUEST_OUTCOMES = f"""
WITH {EVENTS}, {VECTORS}
SELECT request_id, event_id, rating, list_dot_product(p, q) AS prediction, rating - prediction AS residual
FROM score_requests JOIN feed_events USING (user_id, item_id)
LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
WHERE received_at BETWEEN requested_at AND requested_at + INTERVAL 24 HOUR
"""

RUN_STATUSES = f"""
WITH {COST_STEPS}
SELECT run_id, max(iteration) AS last_iteration, arg_max(cost, iteration) AS last_cost,
    min(iteration) FILTER (flat OR delta_change < 0.05) AS first_steady,
    min(iteration) FILTER (cost > previous_cost) AS first_rise
FROM steps GROUP BY run_id
"""
