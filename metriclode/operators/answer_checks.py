"""Validate model responses against the requested schema, the model input and the logged SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metriclode.functions import json_nodes as nodes
from metriclode.functions.columns import (
    is_blank,
    is_one_of,
    matching_labels,
    with_columns_once,
    explode_once,
)
from metriclode.functions.sql_tables import source_tables, split_table_path
from metriclode.functions.sql_text import is_well_formed, sql_tokens
from metriclode.operators.answers import (
    explode_identified_metrics,
    get_latest_responses,
    listed_metric_count,
    triage_responses,
    with_response_text,
)
from metriclode.operators.sieve import split_possible_matches
from metriclode.operators.skew import skew_safe_join
from metriclode.sources.workspace import materialize
from metriclode.vocabulary import BUSINESS_DOMAINS, DATE_GRAINS, GOVERNANCE_ISSUES

_LISTED_METRIC_COLUMNS = ["prediction_id", "metric_no", "dashboard_id", "metric_id"]


def validate_identified_summaries(responses_df: DataFrame) -> DataFrame:
    """Return one row per usable identification response and validation error in its summary."""
    text_fields = ["dashboard_id", "business_domain", "date_grain"]
    count_fields = [
        "complexity_score",
        "consolidation_score",
        "total_metrics_identified",
    ]
    summary = F.col("summary")
    text_cols = {name: nodes.node_text(summary[name]) for name in text_fields}
    count_cols = {
        name: F.coalesce(nodes.node_as_count(summary[name]), F.lit(-1))
        for name in count_fields
    }
    field_errors = matching_labels(
        {
            "wrong_id": ~text_cols["dashboard_id"].eqNullSafe(F.col("request_key")),
            "bad_domain": ~is_one_of(text_cols["business_domain"], BUSINESS_DOMAINS),
            "bad_grain": ~is_one_of(text_cols["date_grain"], DATE_GRAINS),
            "bad_score": ~count_cols["complexity_score"].between(1, 10)
            | ~count_cols["consolidation_score"].between(1, 10),
            "wrong_count": count_cols["total_metrics_identified"] != F.col("listed"),
        }
    )
    summary_node = nodes.member(F.col("document"), "dashboard_summary")
    parsed_df = with_columns_once(
        responses_df,
        summary=nodes.object_members(summary_node, *text_fields, *count_fields),
        listed=listed_metric_count(),
    )
    errors = F.when(summary.isNull(), F.lit(["no_summary"])).otherwise(field_errors)
    return parsed_df.select(
        "prediction_id",
        F.explode(errors).alias("problem"),
        F.col("request_key").alias("dashboard_id"),
    )


def validate_identified_metrics(metrics: DataFrame) -> DataFrame:
    """Return one row per listed metric and validation error in its id, governance label or query."""
    query = F.col("sql_logic")
    is_query = is_well_formed(query) & F.exists(
        sql_tokens(query), lambda token: F.lower(token) == "select"
    )
    parsed_df = with_columns_once(
        metrics, source=F.when(is_query, F.get(source_tables(query), 0))
    )

    path_parts = split_table_path(F.col("source"))
    has_full_path = path_parts["project_name"] != ""
    mismatches = (
        ~is_blank(F.col(name)) & (F.col(name) != part)
        for name, part in path_parts.items()
    )
    # Each window partition holds at most the metrics of a single response.
    id_window = Window.partitionBy("prediction_id", "metric_id")
    error_conditions = {
        "no_id": is_blank(F.col("metric_id")) | is_blank(F.col("base_metric_id")),
        "repeated_id": F.col("metric_id").isNotNull()
        & (F.col("metric_no") > F.col("first_no")),
        "bad_governance": ~F.col("governance_issue").isin(*GOVERNANCE_ISSUES),
        "incomplete_sql": F.col("source").isNull(),
        "short_path": F.col("source").isNotNull() & ~has_full_path,
        "other_table": has_full_path & F.greatest(*mismatches),
    }
    return parsed_df.withColumn("first_no", F.min("metric_no").over(id_window)).select(
        "prediction_id",
        "metric_no",
        F.explode(matching_labels(error_conditions)).alias("problem"),
        "dashboard_id",
    )


def reconcile_batches(requests_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Reconcile request, response and token counts for each batch and stage."""
    batch_keys = ["batch_id", "stage"]
    finish_reason = F.get("response.candidates", 0)["finish_reason"].alias(
        "finish_reason"
    )
    sum_cols = [
        "prediction_count",
        "cut_off_predictions",
        "prompt_tokens",
        "output_tokens",
    ]
    triaged_df = triage_responses(
        with_response_text(predictions_df).select(
            "*", "response.usage.*", finish_reason
        )
    )
    responses_df = materialize(
        triaged_df.groupBy(*batch_keys, "request_id").agg(
            F.bool_or(F.col("status") == "ok").alias("is_usable"),
            F.count("*").alias("prediction_count"),
            F.count_if(F.col("finish_reason") == "MAX_TOKENS").alias(
                "cut_off_predictions"
            ),
            F.sum("prompt_tokens").alias("prompt_tokens"),
            F.sum("output_tokens").alias("output_tokens"),
        )
    )
    outcomes_df = responses_df.groupBy("request_id").agg(
        F.sum("prediction_count").alias("answers"),
        F.bool_or("is_usable").alias("is_usable"),
    )
    request_stats_df = (
        requests_df.join(outcomes_df, "request_id", "left")
        .groupBy(*batch_keys)
        .agg(
            F.count("*").alias("request_count"),
            F.count_if("is_usable").alias("usable_requests"),
            F.count_if(~F.col("is_usable")).alias("rejected_requests"),
            F.count_if(F.col("answers").isNull()).alias("unanswered_requests"),
            F.count_if(F.col("answers") > 1).alias("repeated_requests"),
        )
    )
    request_ids_df = requests_df.select("request_id", F.lit(True).alias("was_asked"))
    prediction_count, *other_sums = (F.sum(name).alias(name) for name in sum_cols)
    orphan_count = F.sum(F.when(F.col("was_asked").isNull(), F.col("prediction_count")))
    response_stats_df = (
        responses_df.join(request_ids_df, "request_id", "left")
        .groupBy(*batch_keys)
        .agg(prediction_count, orphan_count.alias("orphan_predictions"), *other_sums)
    )
    return request_stats_df.join(response_stats_df, batch_keys, "full").fillna(0)


def profile_response_keys(responses_df: DataFrame) -> DataFrame:
    """Count the occurrences of each JSON path and type in each stage's usable responses."""
    values_df = explode_once(
        responses_df, nodes.value_paths(F.col("document")), "value"
    )
    return values_df.groupBy("stage", "value.json_path", "value.json_type").agg(
        F.count("*").alias("value_count"),
        F.count_distinct("prediction_id").alias("answer_count"),
    )


def check_metric_grounding(
    metrics: DataFrame, facts_df: DataFrame, max_names: int = 1_000
) -> DataFrame:
    """Check that each listed metric's dashboard has logged SQL containing its alias and table.

    Args:
        max_names: The maximum number of aliases and tables, including duplicates, that a
            dashboard's statements may contain and still be collected into one row. Larger
            dashboards are joined on individual names, which shuffles several rows per metric and
            name. This setting does not affect the result.
    """
    listed_df = metrics.select(
        *_LISTED_METRIC_COLUMNS, "project_name", "dataset_name", "table_name"
    )
    aliases = F.col("metric_items.metric_id").alias("aliases")
    logged_df = facts_df.select(
        F.col("report_id").alias("dashboard_id"), aliases, "sources"
    )
    listed_df = materialize(listed_df)
    logged_df = materialize(logged_df)

    name_count = F.sum(F.array_size("aliases") + F.array_size("sources")).alias("names")
    large_keys_df = (
        logged_df.groupBy("dashboard_id")
        .agg(name_count)
        .filter(F.col("names") > max_names)
    )
    large_keys_df = materialize(large_keys_df.drop("names"))
    listed_large_df, listed_small_df = split_possible_matches(listed_df, large_keys_df)
    logged_large_df, logged_small_df = split_possible_matches(logged_df, large_keys_df)
    return _check_grounding_by_dashboard(listed_small_df, logged_small_df).unionByName(
        _check_grounding_by_name(listed_large_df, logged_large_df)
    )


def _check_grounding_by_dashboard(
    metrics: DataFrame, statements_df: DataFrame
) -> DataFrame:
    """Check each metric against a single row holding all of its dashboard's aliases and tables."""

    def matches_or_blank(col_name: str, part: Column) -> Column:
        return is_blank(F.col(col_name)) | is_blank(part) | (F.col(col_name) == part)

    def matches_table(path: Column) -> Column:
        project, dataset, table = split_table_path(path).values()
        namespace_matches = matches_or_blank(
            "project_name", project
        ) & matches_or_blank("dataset_name", dataset)
        return (F.col("table_name") == table) & namespace_matches

    names_df = statements_df.select(
        "dashboard_id", F.inline_outer(F.arrays_zip("aliases", "sources"))
    )
    logged_df = names_df.groupBy("dashboard_id").agg(
        F.collect_set(F.lower("aliases")).alias("aliases"),
        F.collect_set("sources").alias("sources"),
    )
    flags = {
        "has_sql": F.col("aliases").isNotNull(),
        "alias_found": F.array_contains("aliases", F.lower("metric_id")),
        "table_found": F.exists("sources", matches_table),
    }
    joined_df = skew_safe_join(metrics, logged_df, "dashboard_id", "left").withColumns(
        flags
    )
    return joined_df.groupBy(*_LISTED_METRIC_COLUMNS).agg(
        *(F.bool_or(F.col(name).eqNullSafe(True)).alias(name) for name in flags)
    )


def _check_grounding_by_name(metrics: DataFrame, statements_df: DataFrame) -> DataFrame:
    """Check metrics without collecting a dashboard's aliases and tables into a single row.

    Both sides are exploded into ``(kind, value)`` join keys, so one equi-join covers all three
    checks. An unknown project or dataset matches any value: each logged table also emits keys with
    a wildcard for either part, and each metric also emits keys that match a logged name with either
    part missing.
    """
    wildcard, empty = F.lit("*"), F.lit("")

    def build_key(kind: str, *parts: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), F.array(empty, *parts).alias("value")
        )

    def build_table_keys(
        projects: list[Column], datasets: list[Column], table: Column
    ) -> Column:
        return F.array(
            *(build_key("table", p, d, table) for p in projects for d in datasets)
        )

    def mark_exact(part: Column) -> Column:
        return F.concat(F.lit("="), part)

    def expand_logged_path(path: Column) -> Column:
        project, dataset, table = split_table_path(path).values()
        return build_table_keys(
            [mark_exact(project), wildcard], [mark_exact(dataset), wildcard], table
        )

    def expand_metric_part(col_name: str) -> list[Column]:
        part = F.col(col_name)
        return [
            F.when(is_blank(part), wildcard).otherwise(mark_exact(v))
            for v in (part, empty)
        ]

    logged_keys = F.concat(
        F.array(build_key("sql")),
        F.transform("aliases", lambda alias: build_key("alias", F.lower(alias))),
        F.flatten(F.transform("sources", expand_logged_path)),
    )
    logged_keys_df = (
        statements_df.distinct()
        .select("dashboard_id", F.inline(logged_keys))
        .distinct()
    )
    metric_keys = F.concat(
        F.array(build_key("sql"), build_key("alias", F.lower("metric_id"))),
        build_table_keys(
            expand_metric_part("project_name"),
            expand_metric_part("dataset_name"),
            F.col("table_name"),
        ),
    )
    joined_df = skew_safe_join(
        metrics.select(*_LISTED_METRIC_COLUMNS, F.inline(metric_keys)),
        logged_keys_df.withColumn("confirmed", F.col("kind")),
        ["dashboard_id", "kind", "value"],
        "left",
    )
    flag_kinds = {"has_sql": "sql", "alias_found": "alias", "table_found": "table"}
    return joined_df.groupBy(*_LISTED_METRIC_COLUMNS).agg(
        *(
            F.bool_or(F.col("confirmed").eqNullSafe(kind)).alias(name)
            for name, kind in flag_kinds.items()
        )
    )


def find_omitted_metrics(responses_df: DataFrame, mined_df: DataFrame) -> DataFrame:
    """Return mined metrics whose alias, ignoring case, is not in the report's latest usable response."""
    latest_df = materialize(
        get_latest_responses(responses_df).select(
            "prediction_id", "request_key", "document"
        )
    )
    reports_df = latest_df.select(
        F.col("request_key").alias("report_id"), "prediction_id"
    )
    alias = F.lower("metric_id").alias("alias")
    listed_df = explode_identified_metrics(latest_df).select("prediction_id", alias)
    return (
        skew_safe_join(mined_df, reports_df, "report_id", costly=True)
        .select("*", alias)
        .join(listed_df, ["prediction_id", "alias"], "left_anti")
        .select(*mined_df.columns, "prediction_id")
    )


def check_consolidation_lineage(
    consolidated_df: DataFrame, originals_df: DataFrame
) -> DataFrame:
    """Label each metric id per consolidation response: ``kept``, ``lost``, ``split`` or ``invented``."""
    response_keys = ["prediction_id", "dashboard_id"]
    source_ids_df = materialize(
        consolidated_df.select(*response_keys, "source_metric_ids")
    )
    cited_df = explode_once(
        source_ids_df, F.array_distinct("source_metric_ids"), "metric_id"
    )
    expected_df = skew_safe_join(
        originals_df.select("dashboard_id", "metric_id").dropna().distinct(),
        source_ids_df.select(*response_keys).distinct(),
        "dashboard_id",
    )
    combined_df = cited_df.select(
        *response_keys, "metric_id", F.lit(True).alias("is_citation")
    ).unionByName(expected_df.withColumn("is_citation", F.lit(False)))
    citation_count = F.count_if("is_citation")
    status = (
        F.when(F.bool_and("is_citation"), "invented")
        .when(citation_count == 0, "lost")
        .when(citation_count == 1, "kept")
        .otherwise("split")
    )
    return combined_df.groupBy("prediction_id", "metric_id", "dashboard_id").agg(
        citation_count.alias("citations"), status.alias("status")
    )
