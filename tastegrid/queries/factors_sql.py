"""DuckDB reference SQL for the queries in ``tastegrid.queries.factors`` that need no linear solver."""

from tastegrid.queries.shared_sql import RATED, RATED_IDS, VECTORS

INIT_FACTORS = f"""
WITH {RATED}, {RATED_IDS},
cells AS (SELECT side, id, if(side = 'user', 123, 124) AS seed, unnest(range(50))::INT AS factor FROM rated_ids)
SELECT side, id, factor, 2 + 4 * ('0x' || md5(concat_ws(':', seed, id, factor))[:8])::BIGINT / pow(2, 32) AS value
FROM cells
"""

ITEM_GRAM_MATRICES = f"""
WITH {RATED}, {VECTORS},
firsts AS (SELECT item_id, p, unnest(range(50))::INT AS factor_a FROM rated JOIN users USING (user_id)),
cells AS (SELECT *, unnest(range(factor_a, 50))::INT AS factor_b FROM firsts)
SELECT item_id, factor_a, factor_b, sum(p[factor_a + 1] * p[factor_b + 1]) AS value FROM cells GROUP BY ALL
"""

USER_WEIGHTED_SUMS = f"""
WITH {RATED}, {VECTORS},
cells AS (
    SELECT user_id, unnest(range(50))::INT AS factor, rating * unnest(q) AS term FROM rated JOIN items USING (item_id)
)
SELECT user_id, factor, sum(term) AS value FROM cells GROUP BY ALL
"""

ASSEMBLE_FACTOR_MATRICES = f"""
WITH {VECTORS},
vectors AS (SELECT 'user' AS side, user_id AS id, p AS features FROM users UNION ALL SELECT 'item', * FROM items),
numbered AS (SELECT *, row_number() OVER (PARTITION BY side ORDER BY id) - 1 AS idx FROM vectors)
SELECT side, idx, unnest(range(50))::INT AS factor, id, unnest(features) AS value FROM numbered
"""
