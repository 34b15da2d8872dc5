"""DuckDB reference SQL for ``tastegrid.queries.files``."""

from tastegrid.queries.shared_sql import (
    COMPLETE_RATING_FILTER,
    EVENTS,
    FLAT,
    RATED,
    parse_bigint_sql,
)

_PADDING = r"\s*"

BLOCKED = f"""blocked_text AS (SELECT *, regexp_replace(line, '\\r$', '') AS text FROM blocked_lines),
blocked_fields AS (
    SELECT *, text LIKE '%:' AS is_header, string_split(text, ',') AS fields,
        max(if(text LIKE '%:', line_no, NULL)) OVER (PARTITION BY file_name ORDER BY line_no) AS header_no
    FROM blocked_text
),
headers AS (
    SELECT file_name, header_no, {parse_bigint_sql("text[:-2]", _PADDING)} AS item_id FROM blocked_fields WHERE is_header
),
blocked AS (
    SELECT file_name, line_no, header_no, is_header, item_id,
        {parse_bigint_sql("fields[1]", _PADDING)} AS user_id,
        {parse_bigint_sql("fields[2]", _PADDING)} AS rating,
        CASE
            WHEN is_header THEN if(item_id >= 0, NULL, 'bad_header')
            WHEN header_no IS NULL THEN 'no_header'
            WHEN item_id IS NULL OR item_id < 0 THEN 'under_bad_header'
            WHEN user_id IS NULL THEN 'bad_user'
            WHEN rating IS NULL THEN 'bad_rating'
        END AS reason
    FROM blocked_fields LEFT JOIN headers USING (file_name, header_no)
)"""

FLAT_LINE_REJECTS = f"""
WITH {FLAT}
SELECT file_name, line_no,
    CASE
        WHEN regexp_full_match(text, ' *') THEN 'blank'
        WHEN len(fields) < 3 THEN 'too_few_fields'
        WHEN user_id IS NULL THEN 'bad_user'
        WHEN item_id IS NULL THEN 'bad_item'
        ELSE 'bad_rating'
    END AS reason,
    line
FROM flat WHERE NOT ({COMPLETE_RATING_FILTER})
"""

BLOCKED_LINE_REJECTS = f"WITH {BLOCKED} SELECT file_name, line_no, reason FROM blocked WHERE reason IS NOT NULL"

BLOCKED_ITEM_BLOCKS = f"""
WITH {BLOCKED}
SELECT file_name, header_no AS line_no, item_id, count(*) FILTER (NOT is_header) AS n_details,
    if(item_id IS NULL, NULL, count(*) OVER (PARTITION BY item_id)) AS n_blocks
FROM blocked WHERE header_no IS NOT NULL GROUP BY file_name, header_no, item_id
"""

EXPORT_FLAT_RATINGS = (
    f"WITH {RATED} SELECT user_id || ',' || item_id || ',' || rating AS line FROM rated"
)

COMBINE_RATING_SOURCES = f"""
WITH {FLAT}, {RATED}, {EVENTS}
SELECT 'flat' AS source, user_id, item_id, rating FROM flat WHERE {COMPLETE_RATING_FILTER}
UNION ALL SELECT 'table', user_id, item_id, rating FROM rated
UNION ALL SELECT 'feed', user_id, item_id, rating FROM feed_events
"""
