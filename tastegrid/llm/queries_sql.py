"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, text, false AS is_item FROM documents
          UNION ALL SELECT NULL, item_id, text, true FROM benchmark)
), windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i:i + 9], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS run
    FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - width + 1)) AS place,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN generate_series(1, len(words) - width + 1)]) AS run
    FROM texts, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE NOT is_item
"""

QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), runs AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - 2)) AS place,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN generate_series(1, len(words) - 2)]) AS run
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT place + skip) AS n_repeat_words
    FROM (SELECT * FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(3) AS skips(skip)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, body, lines, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND 2 * n_dup_lines <= len(lines) AND word_chars BETWEEN 3 * n_words AND 10 * n_words
           AND 10 * n_symbols <= n_words AND 10 * len(regexp_extract_all(body, '\p{Lu}')) <= 4 * word_chars
           AND 10 * len(regexp_extract_all(body, '[0-9]')) <= 3 * word_chars AS kept
FROM measured
"""
