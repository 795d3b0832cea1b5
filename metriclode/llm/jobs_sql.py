"""Equivalent DuckDB queries for the corpus jobs that can be expressed in SQL."""

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER preferred AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER preferred = 1 AS kept, text_sha256
FROM texts
WINDOW preferred AS (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id NULLS LAST)
"""

QUALITY_ASSESSMENT_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           regexp_replace(lower(regexp_replace(coalesce(text, ''), '[\x20\x09\x0B-\x0D]', '', 'g')),
                          '[0-9]+', '0', 'g') AS normal
    FROM documents
), lines AS MATERIALIZED (
    SELECT * FROM (
        SELECT doc, source, md5(normal) AS content, unnest(string_split(text, chr(10))) AS raw,
               unnest(string_split(normal, chr(10))) AS line
        FROM docs
    ) WHERE line <> ''
), hosts AS (
    SELECT source, count(DISTINCT content) AS texts FROM lines GROUP BY source
), frequent AS (
    SELECT lines.source, line
    FROM lines JOIN hosts ON lines.source IS NOT DISTINCT FROM hosts.source
    GROUP BY lines.source, line, texts
    HAVING count(DISTINCT content) > 50
        OR count(DISTINCT content) >= 5 AND 10 * count(DISTINCT content) > texts
), line_counts AS (
    SELECT doc, count(*) - count(DISTINCT raw) AS n_dup_lines, count(f.line) AS n_removed_lines,
           sum(length(raw) + 1) FILTER (f.line IS NOT NULL) AS removed_chars
    FROM lines l LEFT JOIN frequent f ON l.source IS NOT DISTINCT FROM f.source AND l.line = f.line
    GROUP BY doc
), windows AS (
    SELECT doc, place, string_agg(word, ' ') OVER eight AS phrase
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW eight AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
), repeats AS (
    SELECT doc, count(DISTINCT covered) AS n_repeat_words
    FROM (
        SELECT doc, unnest(range(place, place + 8)) AS covered
        FROM (SELECT doc, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc, phrase) > 1)
    ) GROUP BY doc
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(n_removed_lines, 0) AS n_removed_lines,
           coalesce(length(text) + 1 - removed_chars < greatest(50, 0.2 * (length(text) + 1)),
                    false) AS depleted
    FROM docs LEFT JOIN line_counts USING (doc) LEFT JOIN repeats USING (doc)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND NOT depleted AS kept, n_removed_lines, depleted
FROM measured
"""
