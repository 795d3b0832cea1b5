"""Parse raw model responses into typed tables.

A response row has ``prediction_id``, ``stage``, ``request_key`` and ``response_text``. Rows are
always keyed by the request key, because the id that a model echoes is sometimes wrong.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metriclode.functions import json_nodes as nodes
from metriclode.functions.columns import let, with_columns_once
from metriclode.functions.prompts import extract_json_block, response_text
from metriclode.operators.skew import top_n_per_group
from metriclode.sources.files import save_table
from metriclode.vocabulary import (
    CONSOLIDATION,
    GENERATION_ERROR,
    IDENTIFICATION,
    STANDARDIZATION,
)

# Expected JSON fields in each stage's response.
_IDENTIFIED_FIELDS = [
    "metric_id",
    "base_metric_id",
    "metric_name",
    "business_description",
    "project_name",
    "dataset_name",
    "table_name",
    "sql_logic",
    "governance_issue",
    "prompt_version",
    "primary_data_sources",
    "complexity_score",
    "consolidation_score",
    "score_reasoning",
    "total_metrics_identified",
    "date_grain",
]
_COUNT_FIELDS = {"complexity_score", "consolidation_score", "total_metrics_identified"}
_LIST_FIELDS = {"source_metric_ids"}
_CONSOLIDATION_ROOT = "dashboard_analysis_and_consolidation"
_CONSOLIDATED_FIELDS = [
    "consolidated_metric_id",
    "metric_name",
    "business_description",
    "consolidated_sql_core",
    "source_metric_ids",
    "data_sources",
]
_STANDARDIZATION_ROOT = "domain_metric_recommendations"
_RECOMMENDED_FIELDS = [
    "domain_metric_id",
    "metric_name",
    "metric_type",
    "business_description",
    "governed_sql_core",
]

# JSON paths to each stage's metric list and to the consolidation stage's dashboard analysis.
LIST_PATHS = {
    IDENTIFICATION: ("metrics",),
    CONSOLIDATION: (_CONSOLIDATION_ROOT, "consolidated_metrics"),
    STANDARDIZATION: (_STANDARDIZATION_ROOT, "recommended_metrics"),
}
ANALYSIS_PATH = (_CONSOLIDATION_ROOT, "dashboard_summary")


def with_response_text(predictions: DataFrame) -> DataFrame:
    """Extract ``response_text`` from a batch service's nested predictions."""
    return predictions.withColumn("response_text", response_text(F.col("response")))


def with_parsed_json(responses: DataFrame) -> DataFrame:
    """Add the ``json_text`` extracted from a response and, if valid, its root node ``document``."""
    extracted = with_columns_once(
        responses, json_text=extract_json_block(F.col("response_text"))
    )
    return with_columns_once(
        extracted, document=nodes.parse_json_object(F.col("json_text"))
    )


def json_error_reason() -> Column:
    """Return the :func:`with_parsed_json` error: ``no_json``, ``invalid_json`` or null."""
    return F.when(F.col("json_text").isNull(), "no_json").when(
        F.col("document").isNull(), "invalid_json"
    )


def triage_responses(responses: DataFrame) -> DataFrame:
    """Add the :func:`with_parsed_json` columns and a ``status`` of ``ok`` or the error reason."""
    document = F.col("document")
    echoed_id = nodes.member(document, "dashboard_summary", "dashboard_id")
    has_failed = (
        (F.col("stage") == IDENTIFICATION)
        & document.contains(GENERATION_ERROR)
        & (nodes.node_text(echoed_id) == GENERATION_ERROR)
    )
    status = F.coalesce(
        json_error_reason(), F.when(has_failed, "generation_error"), F.lit("ok")
    )
    return with_columns_once(with_parsed_json(responses), status=status)


def filter_usable_responses(triaged: DataFrame) -> DataFrame:
    """Keep the triaged responses that have valid JSON and no generation error."""
    return triaged.filter(F.col("status") == "ok")


def select_ingestion_columns(triaged: DataFrame, stage: str) -> DataFrame:
    """Prune columns for :func:`build_stage_tables`. Only dashboard analyses need ``json_text``."""
    return triaged if stage == CONSOLIDATION else triaged.drop("json_text")


def with_usability_status(triaged: DataFrame) -> DataFrame:
    """Mark responses as ``usable`` or ``rejected``. Only rejected ones keep their raw payload."""
    is_rejected = F.col("status") != "ok"
    raw_columns = [
        name for name in ("response", "response_text") if name in triaged.columns
    ]
    return triaged.withColumns(
        {name: F.when(is_rejected, F.col(name)) for name in raw_columns}
    ).withColumn("verdict", F.when(is_rejected, "rejected").otherwise("usable"))


def split_bad_responses(triaged: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write usable and rejected responses in one pass, and return both as stored.

    They go to the ``verdict=usable`` and ``verdict=rejected`` partitions under ``path``. Rejected
    responses are kept in full, with the error reason in ``status``.
    """
    stored = save_table(with_usability_status(triaged), path, partition_by="verdict")
    is_usable = F.col("verdict") == "usable"
    return stored.filter(is_usable).drop("verdict"), stored.filter(~is_usable).drop(
        "verdict"
    )


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the most recently processed response for each request key."""
    order_by = [F.desc("processed_at"), F.desc("prediction_id")]
    return top_n_per_group(responses, ["request_key"], order_by, 1).drop("rank")


def listed_metric_count() -> Column:
    """Count the metrics listed in an identification response."""
    elements = nodes.array_elements(nodes.member(F.col("document"), "metrics"))
    return F.coalesce(F.array_size(F.filter(elements, nodes.is_object)), F.lit(0)).cast(
        "long"
    )


def _get_field_nodes(node: Column, fields: Sequence[str]) -> Column:
    """Return an object's field nodes as an array, so that one expression can read them all."""
    return let(
        nodes.object_members(node, *fields),
        lambda members: F.array(*(members[n] for n in fields)),
    )


def _explode_objects(
    responses: DataFrame, array: Column, fields: Sequence[str]
) -> DataFrame:
    """Explode an array node's objects, adding position ``metric_no`` and field nodes ``item``."""
    exploded = responses.select(
        "*", F.posexplode(nodes.array_elements(array)).alias("_place", "_element")
    )
    return exploded.filter(nodes.is_object(F.col("_element"))).withColumns(
        {
            "metric_no": F.col("_place") + 1,
            "item": _get_field_nodes(F.col("_element"), fields),
        }
    )


def _to_typed_columns(
    objects: DataFrame, key_column: str, fields: Sequence[str]
) -> DataFrame:
    """Flatten each ``item`` into typed columns, aliasing the request key as ``key_column``."""

    def parse_field(index: int, name: str) -> Column:
        if name in _COUNT_FIELDS:
            return nodes.node_as_count(F.col("item")[index])
        if name in _LIST_FIELDS:
            return F.transform(
                nodes.array_elements(F.col("item")[index]), nodes.node_text
            )
        return F.col("texts")[index]

    return objects.withColumn("texts", F.transform("item", nodes.node_text)).select(
        "prediction_id",
        "metric_no",
        F.col("request_key").alias(key_column),
        *(parse_field(index, name).alias(name) for index, name in enumerate(fields)),
    )


def explode_identified_metrics(usable: DataFrame) -> DataFrame:
    """Return one row per metric, merged with its dashboard summary, which takes precedence."""
    fields = _IDENTIFIED_FIELDS
    summary = F.col("parts.dashboard_summary")
    parts = nodes.object_members(F.col("document"), "dashboard_summary", "metrics")
    in_summary = let(
        nodes.member_names(summary),
        lambda names: F.transform(
            F.lit(fields), lambda name: F.array_contains(names, name)
        ),
    )
    with_summary = with_columns_once(
        with_columns_once(usable, parts=parts),
        summary=_get_field_nodes(summary, fields),
        in_summary=in_summary,
    )

    def override_from_summary(node: Column, index: Column) -> Column:
        return F.when(F.col("in_summary")[index], F.col("summary")[index]).otherwise(
            node
        )

    metrics = _explode_objects(with_summary, F.col("parts.metrics"), fields)
    merged = metrics.withColumn("item", F.transform("item", override_from_summary))
    return _to_typed_columns(merged, "dashboard_id", fields)


def with_dashboard_labels(usable: DataFrame) -> DataFrame:
    """Add the ``dashboard_name`` and ``business_domain`` of the summary, and ``has_summary``."""
    labels = ["dashboard_name", "business_domain"]
    summary = nodes.object_members(
        nodes.member(F.col("document"), "dashboard_summary"), *labels
    )
    return (
        with_columns_once(usable, _summary=summary)
        .withColumns(
            {name: nodes.node_text(F.col("_summary")[name]) for name in labels}
        )
        .withColumn("has_summary", F.col("_summary").isNotNull())
        .drop("_summary")
    )


def distinct_dashboards(usable: DataFrame) -> DataFrame:
    """Return each summary's distinct id, name and domain, even if the response has no metrics."""
    return (
        with_dashboard_labels(usable)
        .filter("has_summary")
        .select(
            F.col("request_key").alias("dashboard_id"),
            "dashboard_name",
            "business_domain",
        )
        .distinct()
    )


def explode_consolidated_metrics(usable: DataFrame) -> DataFrame:
    """Return one row per consolidated metric in the consolidation responses."""
    array = nodes.member(F.col("document"), *LIST_PATHS[CONSOLIDATION])
    objects = _explode_objects(usable, array, _CONSOLIDATED_FIELDS)
    return _to_typed_columns(objects, "dashboard_id", _CONSOLIDATED_FIELDS)


def project_dashboard_analysis(usable: DataFrame) -> DataFrame:
    """Return each non-empty consolidation summary as JSON, since it has no fixed schema.

    Numeric literals are preserved exactly, regardless of length.
    """
    summary = nodes.member(
        nodes.parse_json_object_exact(F.col("json_text")), *ANALYSIS_PATH
    )
    summaries = with_columns_once(usable, summary=summary)
    with_fields = with_columns_once(
        summaries, field_names=nodes.member_names(F.col("summary"))
    )
    return with_fields.filter(F.size("field_names") > 0).select(
        "prediction_id",
        F.col("request_key").alias("dashboard_id"),
        "field_names",
        nodes.exact_node_text(F.col("summary")).alias("summary_json"),
    )


def explode_domain_recommendations(usable: DataFrame) -> DataFrame:
    """Return one row per recommended metric in the standardization responses."""
    array = nodes.member(F.col("document"), *LIST_PATHS[STANDARDIZATION])
    objects = _explode_objects(usable, array, _RECOMMENDED_FIELDS)
    return _to_typed_columns(objects, "business_domain", _RECOMMENDED_FIELDS)


STAGE_TABLE_BUILDERS = {
    IDENTIFICATION: {
        "dashboards": distinct_dashboards,
        "metrics": explode_identified_metrics,
    },
    CONSOLIDATION: {
        "consolidated_metrics": explode_consolidated_metrics,
        "dashboard_analysis": project_dashboard_analysis,
    },
    STANDARDIZATION: {"domain_recommendations": explode_domain_recommendations},
}


def build_stage_tables(usable: DataFrame, stage: str) -> dict[str, DataFrame]:
    """Build the catalog tables from a stage's usable responses, keyed by table name."""
    return {
        name: builder(usable) for name, builder in STAGE_TABLE_BUILDERS[stage].items()
    }
