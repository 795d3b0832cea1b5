"""DuckDB reference queries for :mod:`metriclode.plans.steps` at default settings."""

from metriclode.plans.extraction_sql import EXTRACTION_STEPS, POPULAR_REPORTS
from metriclode.plans.governance_sql import EQUIVALENT_METRICS, VARIANTS
from metriclode.plans.mining_sql import BASE_METRICS

VIEWER_COUNTS = """
SELECT asset_id, asset_title, asset_owner, count(DISTINCT viewer) AS viewers
FROM view_log GROUP BY ALL"""

OWNERS_POPULAR_REPORTS = f"""
SELECT * FROM ({POPULAR_REPORTS})
WHERE lower(asset_owner) IN (SELECT lower(email) FROM owner_list)"""

POPULAR_VIEWS = f"SELECT * FROM view_log SEMI JOIN ({POPULAR_REPORTS}) USING (asset_id)"
KNOWN_USERS = f"{EXTRACTION_STEPS} SELECT * FROM known"
RECENT_JOBS = f"{EXTRACTION_STEPS} SELECT * FROM recent"
LABELLED_JOBS = f"{EXTRACTION_STEPS} SELECT * FROM logged WHERE report_id IS NOT NULL"
ELIGIBLE_JOBS = f"{EXTRACTION_STEPS} SELECT * FROM known_user"
SAMPLE_CANDIDATES = f"{EXTRACTION_STEPS} SELECT * FROM paired"
RANKED_CANDIDATES = f"{EXTRACTION_STEPS} SELECT * FROM ranked"

NAMED_METRICS = """
SELECT saved_metrics.*, dashboard_name
FROM saved_metrics LEFT JOIN saved_dashboards USING (dashboard_id)"""

DOMAIN_METRICS = """
SELECT saved_consolidated.*, business_domain
FROM saved_consolidated LEFT JOIN saved_dashboards USING (dashboard_id)"""

UNIQUE_DASHBOARDS = """
SELECT * FROM saved_dashboards WHERE dashboard_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY dashboard_id ORDER BY dashboard_name NULLS LAST, business_domain NULLS LAST) = 1"""

EXPORTED_REQUESTS = """
SELECT request_key, request.contents[1].parts[1].text AS prompt,
       request.generation_config.temperature AS temperature,
       request.generation_config.max_output_tokens AS max_output_tokens
FROM requests"""

CONSOLIDATION_SCORES = f"""
SELECT report_id, count(*) AS total_metrics_identified,
       count(DISTINCT base_metric_id) AS base_metric_count,
       CAST(1 + 9 * (count(*) - base_metric_count) // greatest(count(*) - 1, 1) AS INT)
           AS consolidation_score
FROM ({BASE_METRICS}) GROUP BY report_id"""

METRIC_LINEAGE = f"""
SELECT dashboard_id, base_metric_id, count(*) AS variant_count,
       list_sort(list_distinct(list(metric_id))) AS source_metric_ids,
       list_sort(list_distinct(list(CASE WHEN table_name <> '' THEN concat_ws(
           '.', nullif(project_name, ''), nullif(dataset_name, ''), table_name) END)))
           AS data_sources
FROM ({VARIANTS}) GROUP BY dashboard_id, base_metric_id"""

METRIC_TYPES = f"""
SELECT business_domain, logic, dashboard_count, count(*) AS member_count,
       CASE WHEN dashboard_count > 1 THEN 'domain_core_metric'
            ELSE 'dashboard_specialized_metric' END AS metric_type
FROM ({EQUIVALENT_METRICS}) GROUP BY ALL"""
