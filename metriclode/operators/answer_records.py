"""Extract JSON objects from model responses with all their members, including unrequested ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metriclode.functions import json_nodes as nodes
from metriclode.functions.columns import with_columns_once
from metriclode.operators.answers import ANALYSIS_PATH, LIST_PATHS
from metriclode.vocabulary import CONSOLIDATION, IDENTIFICATION, STANDARDIZATION

_LIST_TABLES = {
    IDENTIFICATION: "metrics",
    CONSOLIDATION: "consolidated_metrics",
    STANDARDIZATION: "domain_recommendations",
}
_ANALYSIS_TABLE = "dashboard_analysis"
RECORD_TABLES = (*_LIST_TABLES.values(), _ANALYSIS_TABLE)

# Dashboard-level fields, which belong in the dashboard table.
_DASHBOARD_FIELDS = ("dashboard_name", "business_domain")


def extract_response_records(responses_df: DataFrame) -> DataFrame:
    """Return one row per listed metric and non-empty dashboard analysis in usable responses.

    Responses may come from any stage. Each row has ``output_table``, ``prediction_id``,
    ``item_no``, ``request_key`` and ``members``, an array of key-value entries holding exact JSON
    nodes. Identified metrics also inherit the members of their dashboard summary, which take
    precedence on key conflicts, and have the dashboard name and domain removed.
    """
    root = F.col("root")
    stage = F.col("stage")
    table = F.col("output_table")
    is_identification = stage == IDENTIFICATION

    def tag_with_table(table_name: str, objects: Column) -> Column:
        return F.struct(
            F.lit(table_name).alias("output_table"), objects.alias("objects")
        )

    tagged_lists = [
        tag_with_table(
            table_name,
            F.when(
                stage == key, nodes.array_elements(nodes.member(root, *LIST_PATHS[key]))
            ),
        )
        for key, table_name in _LIST_TABLES.items()
    ]
    analysis = F.when(
        stage == CONSOLIDATION, F.array(nodes.member(root, *ANALYSIS_PATH))
    )
    summary = F.when(
        is_identification, nodes.object_entries(nodes.member(root, "dashboard_summary"))
    )
    parsed_df = with_columns_once(
        responses_df, root=nodes.parse_json_object_exact(F.col("json_text"))
    )
    objects_df = (
        with_columns_once(parsed_df, summary=F.coalesce(summary, F.array()))
        .select(
            "*",
            F.inline(F.array(*tagged_lists, tag_with_table(_ANALYSIS_TABLE, analysis))),
        )
        .select("*", F.posexplode("objects").alias("place", "node"))
        .filter(nodes.is_object(F.col("node")))
    )
    item_entries = F.filter(
        "own", lambda entry: ~F.array_contains("summary.key", entry["key"])
    )
    members = F.filter(
        F.concat(item_entries, "summary"),
        lambda entry: ~(is_identification & entry["key"].isin(*_DASHBOARD_FIELDS)),
    )
    return (
        with_columns_once(objects_df, own=nodes.object_entries(F.col("node")))
        .filter((table != _ANALYSIS_TABLE) | (F.size("own") > 0))
        .withColumns({"item_no": F.col("place") + 1, "members": members})
        .select("output_table", "prediction_id", "item_no", "request_key", "members")
    )
