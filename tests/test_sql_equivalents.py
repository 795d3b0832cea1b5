"""Test that each job with an equivalent DuckDB query returns exactly the same rows."""

import pytest

from metriclode.plans import (
    extraction,
    extraction_sql,
    governance,
    governance_sql,
    mining,
    mining_sql,
    steps,
    steps_sql,
    usage,
    usage_sql,
)
from tests.support import assert_same_rows

SQL_EQUIVALENTS = {
    extraction.sample_popular_report_jobs: extraction_sql.SAMPLED_JOBS,
    extraction.sample_cleaned_report_jobs: extraction_sql.CLEANED_SAMPLE,
    extraction.refresh_job_sample: extraction_sql.SAMPLE_CHANGES,
    extraction.extraction_funnel: extraction_sql.EXTRACTION_FUNNEL,
    extraction.popular_reports: extraction_sql.POPULAR_REPORTS,
    extraction.report_directory: extraction_sql.REPORT_DIRECTORY,
    extraction.owner_activity: extraction_sql.OWNER_ACTIVITY,
    extraction.flatten_job_log: extraction_sql.FLAT_JOBS,
    extraction.validate_job_log: extraction_sql.JOB_LOG_PROBLEMS,
    extraction.merge_job_history: extraction_sql.JOB_HISTORY,
    mining.canonicalize_queries: mining_sql.CANONICAL_QUERIES,
    mining.sample_query_shapes: mining_sql.TOP_QUERY_SHAPES,
    mining.identify_metrics: mining_sql.IDENTIFIED_METRICS,
    mining.assign_base_metric: mining_sql.BASE_METRICS,
    mining.flag_governance_issues: mining_sql.GOVERNANCE_FLAGS,
    mining.hardcoded_value_inventory: mining_sql.HARDCODED_VALUES,
    mining.score_complexity: mining_sql.COMPLEXITY_SCORES,
    mining.mining_coverage: mining_sql.MINING_COVERAGE,
    mining.metric_definition_history: mining_sql.DEFINITION_HISTORY,
    governance.dashboards_csv_round_trip: governance_sql.EXPORTED_DASHBOARDS,
    governance.summarize_results: governance_sql.DOMAIN_TOTALS,
    governance.check_catalog_integrity: governance_sql.INTEGRITY_PROBLEMS,
    governance.repair_dashboard_ids: governance_sql.REPAIRED_IDS,
    governance.governance_report: governance_sql.GOVERNANCE_REPORT,
    governance.match_equivalent_metrics: governance_sql.EQUIVALENT_METRICS,
    governance.metric_name_conflicts: governance_sql.NAME_CONFLICTS,
    governance.cross_domain_metrics: governance_sql.CROSS_DOMAIN_METRICS,
    usage.report_cost_ranking: usage_sql.COST_RANKING,
    usage.domain_monthly_cost: usage_sql.MONTHLY_COST,
    usage.unviewed_running_reports: usage_sql.UNVIEWED_RUNNING_REPORTS,
    usage.attribute_jobs_to_views: usage_sql.ATTRIBUTED_JOBS,
    usage.repeated_query_cost: usage_sql.REPEATED_COST,
    usage.reservation_peak_load: usage_sql.PEAK_LOAD,
    usage.metric_cost: usage_sql.METRIC_COST,
    usage.metric_audience: usage_sql.METRIC_AUDIENCE,
    steps.count_report_viewers: steps_sql.VIEWER_COUNTS,
    steps.owners_popular_reports: steps_sql.OWNERS_POPULAR_REPORTS,
    steps.views_of_popular_reports: steps_sql.POPULAR_VIEWS,
    steps.known_users: steps_sql.KNOWN_USERS,
    steps.recent_jobs: steps_sql.RECENT_JOBS,
    steps.labelled_jobs: steps_sql.LABELLED_JOBS,
    steps.eligible_jobs: steps_sql.ELIGIBLE_JOBS,
    steps.sample_candidates: steps_sql.SAMPLE_CANDIDATES,
    steps.ranked_candidates: steps_sql.RANKED_CANDIDATES,
    steps.ordered_sample: extraction_sql.SAMPLED_JOBS,
    steps.named_metrics: steps_sql.NAMED_METRICS,
    steps.domain_metrics: steps_sql.DOMAIN_METRICS,
    steps.unique_dashboards: steps_sql.UNIQUE_DASHBOARDS,
    steps.export_requests: steps_sql.EXPORTED_REQUESTS,
    steps.consolidation_scores: steps_sql.CONSOLIDATION_SCORES,
    steps.metric_lineage: steps_sql.METRIC_LINEAGE,
    steps.metric_types: steps_sql.METRIC_TYPES,
}


@pytest.mark.parametrize("job", SQL_EQUIVALENTS, ids=lambda job: job.__name__)
def test_job_matches_equivalent_sql(spark, data, job):
    assert_same_rows(job(spark, data.dir), data.sql(SQL_EQUIVALENTS[job]))
