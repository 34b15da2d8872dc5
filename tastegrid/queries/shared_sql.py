"""DuckDB common table expressions (CTEs) shared by multiple queries."""


def parse_bigint_sql(expr: str, padding: str = "") -> str:
    """Build SQL that parses ``expr`` as BIGINT, or NULL unless it is optionally signed digits within ``padding``."""
    return f"CASE WHEN regexp_full_match({expr}, '{padding}[+-]?[0-9]+{padding}') THEN TRY_CAST({expr} AS BIGINT) END"


COMPLETE_RATING_FILTER = (
    "user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL"
)
VALID_VECTOR_FILTER = (
    "len(features) = 50 AND len([x FOR x IN features IF isfinite(x)]) = 50"
)

RATED = f"rated AS (SELECT * FROM ratings WHERE {COMPLETE_RATING_FILTER})"
EVENTS = f"feed_events AS (SELECT DISTINCT * FROM rating_feed WHERE {COMPLETE_RATING_FILTER})"

RATED_IDS = """rated_ids AS (
    SELECT 'user' AS side, user_id AS id, count(*) AS n FROM rated GROUP BY user_id
    UNION ALL SELECT 'item', item_id, count(*) FROM rated GROUP BY item_id
)"""

# Copy the lists because DuckDB's dot product fails on nulls even in rows that were filtered out.
VECTORS = f"""users AS (SELECT user_id, [x FOR x IN features] AS p FROM user_factors WHERE {VALID_VECTOR_FILTER}),
items AS (SELECT item_id, [x FOR x IN features] AS q FROM item_factors WHERE {VALID_VECTOR_FILTER})"""

FLAT = f"""flat_text AS (SELECT *, regexp_replace(line, '\\r$', '') AS text FROM flat_lines),
flat_fields AS (SELECT *, string_split(text, ',') AS fields FROM flat_text),
flat AS (
    SELECT *, {parse_bigint_sql("fields[1]")} AS user_id, {parse_bigint_sql("fields[2]")} AS item_id, {parse_bigint_sql("fields[3]")} AS rating
    FROM flat_fields
)"""

FINITE_COSTS = "finite AS (SELECT DISTINCT run_id, iteration, cost FROM run_costs WHERE isfinite(cost))"

COST_STEPS = f"""{FINITE_COSTS},
deltas AS (
    SELECT own.*, before.cost AS previous_cost, abs(own.cost - if(own.iteration = 1, 0, before.cost)) AS delta
    FROM finite own LEFT JOIN finite before ON own.run_id = before.run_id AND before.iteration = own.iteration - 1
),
steps AS (
    SELECT own.*, before.delta AS previous_delta,
        abs(own.delta - before.delta) / nullif(own.delta, 0) AS delta_change,
        own.delta = 0 AND before.delta = 0 AS flat
    FROM deltas own LEFT JOIN deltas before
        ON own.run_id = before.run_id AND before.iteration = own.iteration - 1 AND before.iteration <> 0
)"""
