"""Merge each dashboard's metric variants into one metric per concept, without a model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metriclode.functions.columns import fingerprint
from metriclode.functions.metric_rules import attention_priority
from metriclode.functions.sql_tables import build_table_path
from metriclode.functions.sql_text import is_well_formed

CONCEPT_KEY = ["dashboard_id", "base_metric_id"]
_VALID_SCORES = [str(score) for score in range(1, 11)]


def _get_concept_variants(metrics: DataFrame) -> DataFrame:
    """Return the rows with a non-null concept key. A null base id defaults to the metric id."""
    with_base_id = metrics.withColumn(
        "base_metric_id", F.coalesce("base_metric_id", "metric_id")
    )
    return with_base_id.dropna(subset=CONCEPT_KEY)


def get_dashboard_concepts(metrics: DataFrame) -> DataFrame:
    """Return the distinct ``dashboard_id`` and ``base_metric_id`` pairs to be consolidated."""
    return _get_concept_variants(metrics).select(*CONCEPT_KEY).distinct()


def consolidated_metric_id() -> Column:
    """Build a readable, deterministic id that is unique per dashboard and concept."""
    return F.concat_ws("_", "base_metric_id", fingerprint(*CONCEPT_KEY))


def _lineage_aggregations() -> list[Column]:
    source = build_table_path(
        F.col("project_name"), F.col("dataset_name"), F.col("table_name")
    )
    return [
        F.count("*").alias("variant_count"),
        F.sort_array(F.collect_set("metric_id")).alias("source_metric_ids"),
        F.sort_array(F.collect_set(source)).alias("data_sources"),
    ]


def build_metric_lineage(metrics: DataFrame) -> DataFrame:
    """Return the variant count, metric ids and source tables per dashboard and concept."""
    return (
        _get_concept_variants(metrics)
        .groupBy(*CONCEPT_KEY)
        .agg(*_lineage_aggregations())
    )


def consolidate_metrics(metrics: DataFrame) -> DataFrame:
    """Return one metric per dashboard and concept, with its lineage.

    Variants add period or segment filters to a concept, so the expression and name are taken from
    the simplest variant, the one with the shortest well-formed expression.
    """
    sql_core = F.col("metric_sql_core")
    is_malformed = ~(is_well_formed(sql_core) & sql_core.contains("("))

    def pick_from_simplest(name: str) -> Column:
        return F.min(F.when(F.col(name).isNotNull(), F.struct("plainness", name)))[name]

    merged = (
        _get_concept_variants(metrics)
        .withColumn("plainness", F.struct(is_malformed, F.length(sql_core), sql_core))
        .groupBy(*CONCEPT_KEY)
        .agg(
            pick_from_simplest("metric_name").alias("metric_name"),
            pick_from_simplest("metric_sql_core").alias("consolidated_sql_core"),
            *_lineage_aggregations(),
        )
    )
    return merged.select(
        *CONCEPT_KEY,
        consolidated_metric_id().alias("consolidated_metric_id"),
        *merged.drop(*CONCEPT_KEY).columns,
    )


def build_governance_report(metrics: DataFrame) -> DataFrame:
    """Summarize each dashboard's redundancy, flagged logic and complexity, and add a priority."""
    score = F.col("complexity_score").cast("string")
    valid_score = F.when(score.isin(_VALID_SCORES), score.try_cast("int"))
    is_flagged = F.col("governance_issue").isin("hardcoded_logic", "anti_pattern")
    counts = (
        _get_concept_variants(metrics)
        .groupBy("dashboard_id")
        .agg(
            F.count("*").alias("metric_count"),
            F.count_distinct("base_metric_id").alias("consolidated_count"),
            (F.count("*") - F.count_distinct("base_metric_id")).alias(
                "redundant_count"
            ),
            F.count_if(is_flagged).alias("flagged_count"),
            F.max(valid_score).alias("complexity_score"),
        )
    )
    priority = attention_priority(
        F.col("redundant_count"), F.col("flagged_count"), F.col("complexity_score")
    )
    return counts.withColumn("priority", priority)
