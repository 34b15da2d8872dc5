"""DuckDB reference SQL for ``tastegrid.queries.matrix``."""

from tastegrid.queries.shared_sql import (
    COMPLETE_RATING_FILTER,
    EVENTS,
    FLAT,
    RATED,
    RATED_IDS,
)

ENCODED = f"""{RATED},
encoded AS (
    SELECT *, dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx, dense_rank() OVER (ORDER BY item_id) - 1 AS item_idx
    FROM rated
)"""

USER_INDEX = f"WITH {ENCODED} SELECT DISTINCT user_id, user_idx FROM encoded"

ITEM_INDEX = f"""
WITH {FLAT}
SELECT item_id, row_number() OVER (ORDER BY item_id) - 1 AS item_idx FROM flat WHERE {COMPLETE_RATING_FILTER} GROUP BY item_id
"""

ENCODE_RATINGS = f"WITH {ENCODED} SELECT user_idx, item_idx, rating FROM encoded"

ENCODE_WITH_MODEL_INDEX = f"""
WITH {EVENTS},
known_users AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx FROM user_factors),
known_items AS (SELECT item_id, row_number() OVER (ORDER BY item_id) - 1 AS item_idx FROM item_factors)
SELECT event_id, user_idx, item_idx, rating,
    CASE
        WHEN user_idx IS NULL AND item_idx IS NULL THEN 'unknown_both'
        WHEN user_idx IS NULL THEN 'unknown_user'
        WHEN item_idx IS NULL THEN 'unknown_item'
        ELSE 'ok'
    END AS status
FROM feed_events LEFT JOIN known_users USING (user_id) LEFT JOIN known_items USING (item_id)
"""

EXTEND_ID_INDEX = f"""
WITH {RATED}, {RATED_IDS}, {EVENTS},
seen AS (
    SELECT side, id, false AS in_feed FROM rated_ids
    UNION ALL SELECT 'user', user_id, true FROM feed_events
    UNION ALL SELECT 'item', item_id, true FROM feed_events
),
ids AS (SELECT side, id, bool_and(in_feed) AS is_new FROM seen GROUP BY side, id)
SELECT side, id, row_number() OVER (PARTITION BY side ORDER BY is_new, id) - 1 AS idx, is_new FROM ids
"""

TRANSPOSE_RATINGS = f"""
WITH {ENCODED}
SELECT row_number() OVER (ORDER BY item_idx, user_idx, rating) - 1 AS position, item_idx, user_idx, rating FROM encoded
"""

USER_ITEM_LINKS = f"""
WITH {ENCODED}
SELECT user_idx, list(item_idx ORDER BY item_idx) AS item_idxs, count(*) AS n_links FROM encoded GROUP BY user_idx
"""

ITEM_USER_LINKS = f"""
WITH {ENCODED},
paged AS (
    SELECT *, ((row_number() OVER (PARTITION BY item_idx ORDER BY user_idx) - 1) // 1000)::INT AS page FROM encoded
)
SELECT item_idx, page, list(user_idx ORDER BY user_idx) AS user_idxs FROM paged GROUP BY item_idx, page
"""

USER_SPARSE_ROWS = f"""
WITH {RATED}
SELECT user_id, list(item_id ORDER BY item_id, rating) AS item_ids,
    list(rating ORDER BY item_id, rating) AS item_ratings
FROM rated GROUP BY user_id
"""

USER_ITEM_LINK_PAGES = f"""
WITH {ENCODED},
paged AS (
    SELECT *, ((row_number() OVER (PARTITION BY user_idx ORDER BY item_idx) - 1) // 1000)::INT AS page FROM encoded
)
SELECT user_idx, page, list(item_idx ORDER BY item_idx) AS item_idxs FROM paged GROUP BY user_idx, page
"""

ITEM_SPARSE_COLUMNS = f"""
WITH {RATED},
placed AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY user_id, rating) - 1 AS place FROM rated)
SELECT item_id, (place // 1000)::INT AS page, list(user_id ORDER BY place) AS user_ids,
    list(rating ORDER BY place) AS user_ratings
FROM placed GROUP BY item_id, page
"""
