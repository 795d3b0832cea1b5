"""DuckDB reference queries for :mod:`metriclode.plans.governance` at default settings."""

from metriclode.plans.extraction_sql import VIEWS
from metriclode.plans.mining_sql import TOKEN_CTES

EXPORTED_DASHBOARDS = "SELECT nullif(COLUMNS(*), '') FROM saved_dashboards"

_ROW_COUNTS = """
WITH ids AS (
    SELECT dashboard_id FROM saved_dashboards UNION SELECT dashboard_id FROM saved_metrics
    UNION SELECT dashboard_id FROM saved_consolidated
), counts AS (
    SELECT dashboard_id,
           (SELECT count(*) FROM saved_dashboards t
            WHERE t.dashboard_id IS NOT DISTINCT FROM ids.dashboard_id) AS dashboard_rows,
           (SELECT count(*) FROM saved_metrics t
            WHERE t.dashboard_id IS NOT DISTINCT FROM ids.dashboard_id) AS metric_rows,
           (SELECT count(*) FROM saved_consolidated t
            WHERE t.dashboard_id IS NOT DISTINCT FROM ids.dashboard_id) AS consolidated_rows
    FROM ids
), domains AS (
    SELECT DISTINCT dashboard_id, business_domain FROM saved_dashboards
    WHERE dashboard_id IS NOT NULL AND business_domain IS NOT NULL
)"""

DOMAIN_TOTALS = f"""{_ROW_COUNTS}
SELECT business_domain, count(*) AS dashboard_count,
       CAST(sum(metric_rows) AS BIGINT) AS metric_count,
       CAST(sum(consolidated_rows) AS BIGINT) AS consolidated_count
FROM counts LEFT JOIN domains USING (dashboard_id) WHERE dashboard_id IS NOT NULL GROUP BY ALL"""

INTEGRITY_PROBLEMS = f"""{_ROW_COUNTS},
found AS (
    SELECT dashboard_id, unnest(CASE WHEN dashboard_id IS NULL THEN ['null_id'] ELSE [
        CASE WHEN dashboard_rows = 0 THEN 'not_listed' END,
        CASE WHEN dashboard_rows > 1 THEN 'listed_twice' END,
        CASE WHEN dashboard_rows > 0 AND dashboard_id NOT IN (SELECT dashboard_id FROM domains)
             THEN 'no_domain' END,
        CASE WHEN metric_rows > 0 AND consolidated_rows = 0 THEN 'not_consolidated' END,
        CASE WHEN consolidated_rows > 0 AND metric_rows = 0 THEN 'no_source_metrics' END] END)
            AS problem,
        dashboard_rows, metric_rows, consolidated_rows
    FROM counts
)
SELECT * FROM found WHERE problem IS NOT NULL"""

REPAIRED_IDS = f"""
WITH reports AS (SELECT DISTINCT report_id FROM ({VIEWS}) WHERE report_id IS NOT NULL),
strays AS (
    SELECT dashboard_id FROM saved_dashboards WHERE dashboard_id IS NOT NULL EXCEPT FROM reports
)
SELECT dashboard_id, count(report_id) AS candidate_count,
       CASE WHEN candidate_count = 1 THEN min(report_id) END AS repaired_id
FROM strays LEFT JOIN reports ON levenshtein(dashboard_id, report_id) = 1 GROUP BY dashboard_id"""

VARIANTS = """
SELECT * REPLACE (coalesce(base_metric_id, metric_id) AS base_metric_id) FROM saved_metrics
WHERE dashboard_id IS NOT NULL AND coalesce(base_metric_id, metric_id) IS NOT NULL"""

GOVERNANCE_REPORT = f"""
WITH counts AS (
    SELECT dashboard_id, count(*) AS metric_count,
           count(DISTINCT base_metric_id) AS consolidated_count,
           metric_count - consolidated_count AS redundant_count,
           count(*) FILTER (governance_issue IN ('hardcoded_logic', 'anti_pattern'))
               AS flagged_count,
           max(TRY_CAST(complexity_score AS INT))
               FILTER (regexp_full_match(complexity_score, '[1-9]|10')) AS complexity_score
    FROM ({VARIANTS}) GROUP BY dashboard_id
)
SELECT *, (redundant_count + flagged_count) * coalesce(complexity_score, 1) AS priority
FROM counts"""

# Requires a ``texts(text)`` table and defines ``logics(text_id, logic)``.
LOGIC_CTES = f"""{TOKEN_CTES},
logics AS (
    SELECT text_id, string_agg(token, ' ' ORDER BY place) AS logic FROM tokens
    WHERE NOT in_qualifier GROUP BY text_id
)"""

_DEFINITIONS = f"""
WITH texts AS (SELECT consolidated_sql_core AS text FROM saved_consolidated), {LOGIC_CTES},
definitions AS (
    SELECT * FROM saved_consolidated JOIN logics ON md5(consolidated_sql_core) = text_id
    JOIN saved_dashboards USING (dashboard_id) WHERE business_domain IS NOT NULL
)"""

EQUIVALENT_METRICS = f"""{_DEFINITIONS}
SELECT DISTINCT business_domain, logic, dashboard_id, consolidated_metric_id,
       count(DISTINCT dashboard_id) OVER (PARTITION BY business_domain, logic) AS dashboard_count
FROM definitions"""

NAME_CONFLICTS = f"""{_DEFINITIONS},
uses AS (
    SELECT *, count(DISTINCT dashboard_id) OVER (PARTITION BY business_domain, name_key, logic) AS n
    FROM (SELECT *, trim(lower(metric_name), ' ') AS name_key FROM definitions) WHERE name_key <> ''
)
SELECT business_domain, name_key, count(DISTINCT logic) AS definition_count,
       count(DISTINCT dashboard_id) AS dashboard_count,
       first(logic ORDER BY n DESC, logic) AS leading_logic, max(n) AS leading_dashboards
FROM uses GROUP BY business_domain, name_key HAVING definition_count > 1"""

CROSS_DOMAIN_METRICS = f"""
SELECT logic, list_sort(list(DISTINCT business_domain)) AS domains,
       count(DISTINCT dashboard_id) AS dashboard_count,
       count(DISTINCT business_domain) FILTER (matched.dashboard_count > 1) AS core_domain_count
FROM ({EQUIVALENT_METRICS}) matched
WHERE business_domain IN ('advertising', 'finance', 'consumer', 'operations', 'marketing', 'sales',
                          'product', 'hr', 'other')
GROUP BY logic HAVING len(domains) > 1 AND count(DISTINCT dashboard_id) > 1"""
