"""DuckDB reference queries for :mod:`metriclode.plans.mining` at default settings.

Statements are exploded into one row per token, which is slow but easy to follow.
"""

from metriclode.plans.extraction_sql import FLAT_JOBS, JOB_HISTORY, SAMPLED_JOBS

_TOKEN_OR_COMMENT_PATTERN = (
    r"""(?s)--[^\n]*|/\*.*?\*/|''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"|`(?:[^`\\]|\\.)*`"""
    r"|\d+(?:\.\d+)?|[A-Za-z_]\w*|<=|>=|<>|!=|\|\||/\*|[^ \t\n\v\f\r]"
)

# Requires ``texts(text)``. Defines ``readable(text_id)`` for well-formed SQL, and its ``tokens``.
TOKEN_CTES = f"""
listed AS (
    SELECT md5(text) AS text_id,
           [t FOR t IN regexp_extract_all(text, '{_TOKEN_OR_COMMENT_PATTERN}')
            IF t NOT LIKE '--%' AND t NOT LIKE '/*_%'] AS parts
    FROM (SELECT DISTINCT text FROM texts WHERE text IS NOT NULL)
), unfolded AS (
    SELECT *, regexp_matches(written, '^[A-Za-z_]') AS is_word,
           CASE WHEN is_word THEN lower(written) ELSE written END AS token,
           sum(CASE written WHEN '(' THEN 1 WHEN ')' THEN -1 ELSE 0 END)
               OVER (PARTITION BY text_id ORDER BY place) AS depth
    FROM (SELECT text_id, unnest(parts) AS written, generate_subscripts(parts, 1) AS place
          FROM listed)
), readable AS (
    SELECT text_id FROM listed EXCEPT
    SELECT text_id FROM unfolded GROUP BY text_id
    HAVING bool_or(token IN ('''', '"', '`', '/*')) OR min(depth) < 0 OR arg_max(depth, place) <> 0
), tokens AS (
    SELECT *, lag(token) OVER reading AS before, lead(token) OVER reading AS after,
           coalesce(is_word AND after = '.' OR token = '.' AND lag(is_word) OVER reading, false)
               AS in_qualifier
    FROM unfolded SEMI JOIN readable USING (text_id)
    WINDOW reading AS (PARTITION BY text_id ORDER BY place)
)"""

_JOB_LOG_CTES = f"""
WITH jobs AS (SELECT *, md5(query_text) AS text_id FROM ({FLAT_JOBS})),
labelled AS (SELECT * FROM jobs WHERE report_id IS NOT NULL),
texts AS (SELECT query_text AS text FROM jobs), {TOKEN_CTES}"""

CANONICAL_QUERIES = f"""{_JOB_LOG_CTES},
forms AS (
    SELECT text_id, coalesce(string_agg(token, ' ' ORDER BY place), '') AS canonical_sql,
           coalesce(string_agg(CASE WHEN regexp_matches(token, '^[0-9''"]') THEN '?' ELSE token END,
                               ' ' ORDER BY place), '') AS query_shape
    FROM readable LEFT JOIN tokens USING (text_id) GROUP BY text_id
)
SELECT query_text, count(*) AS log_rows, canonical_sql IS NOT NULL AS well_formed,
       canonical_sql, query_shape
FROM jobs LEFT JOIN forms USING (text_id) WHERE text_id IS NOT NULL GROUP BY ALL"""

TOP_QUERY_SHAPES = f"""
SELECT report_id,
       CAST(row_number() OVER (PARTITION BY report_id ORDER BY count(*) DESC, query_shape) AS INT)
           AS shape_no,
       query_shape, count(*) AS log_rows, min(query_text) AS example_sql,
       count(*) OVER (PARTITION BY report_id) AS shape_count
FROM ({FLAT_JOBS}) JOIN ({CANONICAL_QUERIES}) USING (query_text)
WHERE report_id IS NOT NULL AND well_formed
GROUP BY report_id, query_shape QUALIFY shape_no <= 6"""

COMPLEXITY_SCORES = f"""{_JOB_LOG_CTES},
runs AS (SELECT DISTINCT report_id, text_id FROM labelled SEMI JOIN readable USING (text_id)),
calls AS (
    SELECT report_id, count(DISTINCT token) AS functions FROM runs JOIN tokens USING (text_id)
    WHERE is_word AND after = '(' AND token NOT IN (
        'all', 'and', 'as', 'between', 'by', 'case', 'distinct', 'else', 'exists', 'from', 'having',
        'in', 'join', 'not', 'on', 'or', 'over', 'select', 'then', 'using', 'when', 'where')
    GROUP BY report_id
), per_text AS (
    SELECT report_id, text_id, count(*) FILTER (token = 'join') AS joins,
           count(*) FILTER (token = 'over') AS windows, count(*) FILTER (token = 'when') AS whens
    FROM runs LEFT JOIN tokens USING (text_id) GROUP BY ALL
)
SELECT report_id, CAST(coalesce(max(functions), 0) AS INT) AS function_count,
       CAST(max(joins) AS INT) AS max_joins, CAST(max(windows) AS INT) AS max_windows,
       CAST(max(whens) AS INT) AS max_whens,
       1 + least(function_count // 3, 3) + least(max_joins, 2) + least(max_windows, 2)
         + least(max_whens, 2) AS complexity_score
FROM per_text LEFT JOIN calls USING (report_id) GROUP BY report_id"""

# Adds ``mined(text_id, metric_id, metric_sql_core)`` and its per-report aggregate, ``metrics``.
MINING_CTES = f"""{_JOB_LOG_CTES},
borders AS (
    SELECT text_id, place, token, depth + CAST(token = ')' AS INT) AS level FROM tokens
    WHERE token IN ('select', ',', ')', ';', 'union', 'intersect', 'where', 'having', 'qualify')
       OR token = 'from' AND before <> 'distinct' OR token IN ('group', 'order') AND after = 'by'
       OR token = 'limit' AND regexp_matches(after, '^[0-9]')
       OR token = 'except' AND after IN ('distinct', 'all', 'select')
    UNION ALL SELECT text_id, max(place) + 1, ';', 0 FROM tokens GROUP BY text_id
), spans AS (
    SELECT text_id, place AS opens, lead(place) OVER same_level AS closes FROM borders
    WINDOW same_level AS (PARTITION BY text_id, level ORDER BY place)
    QUALIFY last_value(nullif(token, ',') IGNORE NULLS) OVER same_level = 'select'
), mined AS (
    SELECT DISTINCT spans.text_id, replace(arg_max(written, place), '`', '') AS metric_id,
           string_agg(token, ' ' ORDER BY place) FILTER (
               place < closes - 2 AND NOT in_qualifier
               AND NOT (token = 'distinct' AND before = 'select')) AS metric_sql_core
    FROM spans JOIN tokens ON spans.text_id = tokens.text_id AND place > opens AND place < closes
    GROUP BY spans.text_id, opens
    HAVING arg_max(before = 'as' AND (is_word OR token LIKE '`%'), place)
       AND NOT bool_or(token = 'select')
       AND bool_or(after = '(' AND token IN (
           'sum', 'count', 'countif', 'avg', 'min', 'max', 'approx_count_distinct'))
), metrics AS (
    SELECT report_id, metric_id, metric_sql_core, count(*) AS log_rows
    FROM labelled JOIN mined USING (text_id) GROUP BY ALL
)"""

IDENTIFIED_METRICS = f"{MINING_CTES} SELECT * FROM metrics"

BASE_METRICS = f"""{MINING_CTES},
stems AS (
    SELECT *, [piece FOR piece IN regexp_split_to_array(lower(metric_id), '[_ ]') IF piece NOT IN (
        '', 'total', 'ytd', 'qtd', 'mtd', 'wtd', 'ly', 'lq', 'lm', 'lw')] AS pieces
    FROM metrics
)
SELECT report_id, metric_id, metric_sql_core,
       CASE WHEN len(pieces) = 0 THEN lower(metric_id)
            WHEN starts_with(metric_sql_core, 'sum (') THEN 'total_' || array_to_string(pieces, '_')
            ELSE array_to_string(pieces, '_') END AS base_metric_id
FROM stems"""

_CORE_TOKENS = f"regexp_extract_all(metric_sql_core, '{_TOKEN_OR_COMMENT_PATTERN}')"

GOVERNANCE_FLAGS = f"""{MINING_CTES},
risky AS (
    SELECT text_id FROM tokens
    WHERE token = 'select' AND after = '*' OR token = 'cross' AND after = 'join'
), held AS (
    SELECT report_id, metric_id, metric_sql_core, {_CORE_TOKENS} AS parts,
           bool_or(text_id IN (FROM risky)) AS risky_query
    FROM labelled JOIN mined USING (text_id) GROUP BY ALL
)
SELECT report_id, metric_id, metric_sql_core,
       len([part FOR part IN parts IF part[1] IN ('''', '"')]) > 0 AS has_literal,
       len([n FOR n IN range(1, len(parts) + 1) IF parts[n] = '/'
            AND NOT regexp_matches(coalesce(parts[n + 1], ''), '^([0-9]|nullif$)')]) > 0
           AS unguarded_division,
       risky_query,
       CASE WHEN has_literal THEN 'hardcoded_logic'
            WHEN unguarded_division OR risky_query THEN 'anti_pattern'
            ELSE 'none' END AS governance_issue
FROM held"""

HARDCODED_VALUES = f"""{MINING_CTES},
uses AS (
    SELECT DISTINCT report_id, metric_id, metric_sql_core, part[2:-2] AS literal_text
    FROM (SELECT *, unnest({_CORE_TOKENS}) AS part FROM metrics) WHERE part[1] IN ('''', '"')
)
SELECT literal_text, count(*) AS metric_count, count(DISTINCT report_id) AS report_count,
       count(DISTINCT metric_sql_core) AS definition_count, min(metric_sql_core) AS example_core
FROM uses GROUP BY literal_text"""

MINING_COVERAGE = f"""{MINING_CTES},
outcomes AS (
    SELECT report_id, count(*) FILTER (text_id IS NULL) AS no_sql_rows,
           count(*) FILTER (text_id IS NOT NULL AND text_id NOT IN (FROM readable))
               AS ill_formed_rows,
           count(*) FILTER (text_id IN (FROM readable EXCEPT SELECT text_id FROM mined))
               AS no_metric_rows,
           count(*) FILTER (text_id IN (SELECT text_id FROM mined)) AS metric_rows
    FROM labelled GROUP BY report_id
), in_sample AS (
    SELECT report_id, count(DISTINCT (metric_id, metric_sql_core)) FILTER (metric_id IS NOT NULL)
               AS sampled_metric_count
    FROM ({SAMPLED_JOBS}) LEFT JOIN mined ON md5(query_text) = text_id GROUP BY report_id
)
SELECT outcomes.*,
       (SELECT count(*) FROM metrics WHERE metrics.report_id = outcomes.report_id) AS metric_count,
       sampled_metric_count
FROM outcomes LEFT JOIN in_sample USING (report_id)"""

DEFINITION_HISTORY = f"""{MINING_CTES},
sightings AS (
    SELECT report_id, metric_id, start_time, job_id, min(metric_sql_core) AS core
    FROM ({JOB_HISTORY}) JOIN mined ON md5(query_text) = text_id
    WHERE report_id IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT *, core IS DISTINCT FROM lag(core) OVER (
        PARTITION BY report_id, metric_id ORDER BY start_time, job_id) AS is_new
    FROM sightings
), versions AS (
    SELECT *, CAST(count(*) FILTER (is_new) OVER (
        PARTITION BY report_id, metric_id ORDER BY start_time, job_id) AS INT) AS version_no
    FROM changes
)
SELECT report_id, metric_id, version_no, min(core) AS metric_sql_core,
       min(start_time) AS valid_from,
       lead(min(start_time)) OVER (PARTITION BY report_id, metric_id ORDER BY version_no)
           AS valid_to,
       count(*) AS job_count
FROM versions GROUP BY report_id, metric_id, version_no"""
