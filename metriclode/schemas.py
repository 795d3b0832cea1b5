"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Mapping

from metriclode.settings import JOB_FIELD_PATHS

VIEW_LOG = """
    event_id bigint, event_time timestamp, event_name string, asset_id string,
    asset_title string, asset_owner string, viewer string"""

REQUEST = """struct<
    contents: array<struct<role: string, parts: array<struct<text: string>>>>,
    generation_config: struct<temperature: double, max_output_tokens: int>>"""

RESPONSE = """struct<
    candidates: array<struct<
        content: struct<parts: array<struct<text: string>>>, finish_reason: string>>,
    usage: struct<prompt_tokens: bigint, output_tokens: bigint>>"""

_JOB_FIELD_TYPES = {
    "entry_id": "bigint",
    "received_at": "timestamp",
    "username": "string",
    "job_id": "string",
    "labels": "array<struct<key: string, value: string>>",
    "query_text": "string",
    "start_time": "timestamp",
    "end_time": "timestamp",
    "total_slot_ms": "bigint",
    "total_processed_bytes": "bigint",
    "total_billed_bytes": "bigint",
    "reservation": "string",
}


def job_log_schema(paths: Mapping[str, str] = JOB_FIELD_PATHS) -> str:
    """Build the nested DDL schema of a job log from the dotted path of each field."""
    root: dict = {}
    for name, data_type in _JOB_FIELD_TYPES.items():
        *parents, leaf = paths[name].split(".")
        node = root
        for parent in parents:
            node = node.setdefault(parent, {})
        node[leaf] = data_type
    return _to_ddl_fields(root)


def _to_ddl_fields(node: dict) -> str:
    return ", ".join(
        f"`{name}` {child if isinstance(child, str) else f'struct<{_to_ddl_fields(child)}>'}"
        for name, child in node.items()
    )


TABLES = {
    "view_log": VIEW_LOG,
    "job_log": job_log_schema(),
    "requests": f"""
        request_id bigint, batch_id string, stage string, request_key string,
        request {REQUEST}""",
    "predictions": f"""
        prediction_id bigint, request_id bigint, batch_id string, stage string,
        request_key string, processed_at timestamp, error string, response {RESPONSE}""",
    "saved_dashboards": "dashboard_id string, dashboard_name string, business_domain string",
    "saved_metrics": """
        dashboard_id string, metric_id string, base_metric_id string, metric_name string,
        metric_sql_core string, project_name string, dataset_name string, table_name string,
        governance_issue string, complexity_score string""",
    "saved_consolidated": """
        dashboard_id string, consolidated_metric_id string, metric_name string,
        business_description string, consolidated_sql_core string""",
    "owner_list": "email string",
    "domain_keywords": "keyword string, business_domain string",
    "prompt_templates": "stage string, template_text string",
}

# Maps each saved table to the (CSV directory, schema) that its model stage writes.
SAVED_OUTPUTS = {
    "saved_dashboards": ("dashboards", TABLES["saved_dashboards"]),
    "saved_metrics": (
        "metrics",
        """prediction_id bigint, metric_no int, dashboard_id string, metric_id string,
        base_metric_id string, metric_name string, business_description string,
        project_name string, dataset_name string, table_name string, sql_logic string,
        governance_issue string, prompt_version string, primary_data_sources string,
        complexity_score int, consolidation_score int, score_reasoning string,
        total_metrics_identified int, date_grain string""",
    ),
    "saved_consolidated": (
        "consolidated_metrics",
        """prediction_id bigint, metric_no int, dashboard_id string, consolidated_metric_id string,
        metric_name string, business_description string, consolidated_sql_core string,
        source_metric_ids array<string>, data_sources string""",
    ),
}
