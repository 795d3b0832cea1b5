"""Reconcile model answers across prompts and classify adoption of the recommended metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metriclode.functions.columns import value_with_max_weight, with_columns_once
from metriclode.functions.metric_rules import domain_metric_id
from metriclode.functions.sql_text import expression_logic
from metriclode.operators.skew import skew_safe_join
from metriclode.operators.standardization import (
    DEFINITION_KEY,
    get_most_common_wording,
    count_dashboards,
    get_dashboard_domains,
)
from metriclode.sources.workspace import materialize
from metriclode.vocabulary import CORE_METRIC, SPECIALIZED_METRIC

_ANSWER_POSITION_COLUMNS = ["prediction_id", "metric_no"]


def merge_consolidated_metrics(
    consolidated: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Merge consolidated metrics into one row per dashboard and base id, combining their sources.

    A metric's base id is the smallest base id among its source ``metrics``, falling back to its own
    id. All other columns come from the first row of each group.
    """
    sources = consolidated.select(
        "dashboard_id",
        *_ANSWER_POSITION_COLUMNS,
        F.explode("source_metric_ids").alias("metric_id"),
    )
    base_ids = metrics.groupBy("dashboard_id", "metric_id").agg(
        F.min("base_metric_id").alias("base")
    )
    grouped_sources = sources.join(base_ids, ["dashboard_id", "metric_id"]).groupBy(
        *_ANSWER_POSITION_COLUMNS
    )
    merge_key = F.coalesce(
        "base", "consolidated_metric_id", F.concat_ws(" ", *_ANSWER_POSITION_COLUMNS)
    )
    first_row = F.min_by(
        F.struct(*consolidated.columns), F.struct(*_ANSWER_POSITION_COLUMNS)
    )
    all_sources = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set("source_metric_ids")))
    )
    return (
        consolidated.join(
            grouped_sources.agg(F.min("base").alias("base")),
            _ANSWER_POSITION_COLUMNS,
            "left",
        )
        .groupBy("dashboard_id", merge_key)
        .agg(first_row.withField("source_metric_ids", all_sources).alias("merged"))
        .select("merged.*")
    )


def with_recommended_logic(recommendations: DataFrame) -> DataFrame:
    """Add each recommendation's normalized ``logic``, or null if its SQL is missing or invalid."""
    return with_columns_once(
        recommendations, logic=expression_logic(F.col("governed_sql_core"))
    )


def get_latest_per_request(df: DataFrame, predictions: DataFrame) -> DataFrame:
    """Keep the rows from each request's latest prediction, ignoring predictions with no rows."""
    materialized = materialize(df)
    recency = F.struct("processed_at", "prediction_id")
    latest = (
        predictions.join(
            materialized.select("prediction_id").distinct(),
            "prediction_id",
            "left_semi",
        )
        .groupBy("request_id")
        .agg(F.max(recency)["prediction_id"].alias("prediction_id"))
    )
    return materialized.join(latest, "prediction_id", "left_semi")


def _answer_count() -> Column:
    return F.count_distinct("prediction_id").alias("answer_count")


def reconcile_recommendations(
    recommendations: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Merge recommendations into one definition per domain and logic, flagging conflicts.

    A definition is core if any of its recommendations is. ``type_conflict`` is set if it was
    recommended as both core and specialized, and ``id_conflict`` if one of its ids is also used for
    different logic in the domain. A ``dashboard_count`` of 0 means that none of the dashboard
    ``definitions`` uses this logic.

    Args:
        recommendations: Materialized rows of :func:`with_recommended_logic` with non-null logic.
    """
    id_key = ["business_domain", "domain_metric_id"]
    id_logic_pairs = recommendations.select(*id_key, "logic").dropna().distinct()
    reused_ids = (
        id_logic_pairs.groupBy(*id_key)
        .count()
        .filter(F.col("count") > 1)
        .select(*id_key)
    )
    id_conflicts = (
        skew_safe_join(id_logic_pairs, reused_ids, id_key, "left_semi")
        .select(*DEFINITION_KEY)
        .distinct()
    )

    is_core, is_specialized = (
        F.some(F.col("metric_type").eqNullSafe(type_name))
        for type_name in (CORE_METRIC, SPECIALIZED_METRIC)
    )
    metric_types = recommendations.groupBy(*DEFINITION_KEY).agg(
        F.when(is_core, CORE_METRIC)
        .when(is_specialized, SPECIALIZED_METRIC)
        .alias("metric_type"),
        _answer_count(),
        (is_core & is_specialized).alias("type_conflict"),
    )
    return (
        metric_types.join(get_most_common_wording(recommendations), DEFINITION_KEY)
        .join(
            id_conflicts.withColumn("id_conflict", F.lit(True)), DEFINITION_KEY, "left"
        )
        .join(count_dashboards(definitions, DEFINITION_KEY), DEFINITION_KEY, "left")
        .fillna({"id_conflict": False, "dashboard_count": 0})
        .select(
            "business_domain",
            F.col("logic").alias("governed_sql_core"),
            domain_metric_id(F.col("business_domain"), F.col("logic")).alias(
                "domain_metric_id"
            ),
            *("metric_name", "metric_type", "business_description"),
            *("answer_count", "type_conflict", "id_conflict", "dashboard_count"),
        )
    )


def _normalize_name(column_name: str) -> Column:
    words = F.array_join(
        F.regexp_extract_all(column_name, F.lit("[A-Za-z0-9]+"), 0), " "
    )
    return F.nullif(F.lower(words), F.lit(""))


def classify_library_adoption(
    metrics: DataFrame, dashboards: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Return each mined metric's ``status`` and matching definition in each domain of its report.

    A metric is ``governed`` if the domain recommends its calculation under any name. Otherwise it
    ``deviates`` if its normalized alias matches a definition's normalized name; if several match,
    the one with the most answers is returned. Remaining metrics are ``ungoverned``, or
    ``no_domain`` if the report has no domain.
    """
    library = materialize(recommendations.groupBy(*DEFINITION_KEY).agg(_answer_count()))
    name_key = ["business_domain", "words"]
    names = recommendations.select(
        *DEFINITION_KEY, _normalize_name("metric_name").alias("words")
    )
    logic_by_name = (
        skew_safe_join(names.distinct(), library, DEFINITION_KEY)
        .groupBy(*name_key)
        .agg(value_with_max_weight("logic", "answer_count").alias("meant"))
    )
    domains = get_dashboard_domains(dashboards).withColumnRenamed(
        "dashboard_id", "report_id"
    )
    mined = metrics.select(
        "report_id", "metric_id", F.col("metric_sql_core").alias("logic")
    )
    domain_metrics = materialize(
        skew_safe_join(mined, domains, "report_id", "left", costly=True)
    )
    matched = skew_safe_join(domain_metrics, library, DEFINITION_KEY, "left")
    matched = matched.withColumn("words", _normalize_name("metric_id"))

    is_governed = F.col("answer_count").isNotNull()
    status = (
        F.when(F.isnull("business_domain"), "no_domain")
        .when(is_governed, "governed")
        .when(F.col("meant").isNotNull(), "deviates")
        .otherwise("ungoverned")
    )
    return skew_safe_join(matched, logic_by_name, name_key, "left", costly=True).select(
        "report_id",
        "metric_id",
        F.col("logic").alias("metric_sql_core"),
        "business_domain",
        status.alias("status"),
        F.when(is_governed, F.col("logic"))
        .otherwise(F.col("meant"))
        .alias("governed_sql_core"),
    )
