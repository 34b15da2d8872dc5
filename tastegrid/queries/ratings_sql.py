"""DuckDB reference SQL for ``tastegrid.queries.ratings``."""

from tastegrid.queries.shared_sql import EVENTS, RATED, RATED_IDS

RATINGS_QUALITY_REPORT = f"""
WITH {RATED},
pairs AS (SELECT count(*) AS n, count(DISTINCT rating) AS n_values FROM rated GROUP BY user_id, item_id)
SELECT
    (SELECT count(*) FROM ratings) AS n_rows,
    (SELECT count(*) FROM ratings WHERE user_id IS NULL) AS null_users,
    (SELECT count(*) FROM ratings WHERE item_id IS NULL) AS null_items,
    (SELECT count(*) FROM ratings WHERE rating IS NULL) AS null_ratings,
    count(*) AS n_complete,
    count(DISTINCT user_id) AS n_users,
    count(DISTINCT item_id) AS n_items,
    count(DISTINCT (user_id, item_id)) AS n_pairs,
    count(*) FILTER (rating < 1 OR rating > 5) AS off_scale,
    (SELECT count(*) FROM pairs WHERE n > 1) AS repeated_pairs,
    (SELECT count(*) FROM pairs WHERE n_values > 1) AS conflicting_pairs,
    n_pairs / nullif(n_users::DOUBLE * n_items, 0) AS density
FROM rated
"""

RATING_COUNT_HISTOGRAM = f"""
WITH {RATED}, {RATED_IDS}
SELECT side, 1::BIGINT << floor(log2(n))::INT AS bucket, count(*) AS n_ids, sum(n)::BIGINT AS n_ratings,
    max(n) AS max_ratings, count(*) FILTER (n < 50) AS n_below_rank
FROM rated_ids GROUP BY side, bucket
"""

CAP_USERS = f"WITH {RATED} SELECT user_id, item_id, rating FROM rated WHERE user_id <= 1000000000"

UPSERT_LATEST_RATINGS = f"""
WITH {RATED}, {EVENTS},
candidates AS (
    SELECT user_id, item_id, rating, rated_on::TIMESTAMP AS given_at, 'table' AS source, NULL AS event_id FROM rated
    UNION ALL SELECT user_id, item_id, rating, coalesce(rated_at, received_at), 'feed', event_id FROM feed_events
)
SELECT user_id, item_id, rating, given_at::DATE AS rated_on, source FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY given_at DESC NULLS LAST, source, event_id DESC, rating DESC
) = 1
"""
