"""Build all five catalogue tables using rules instead of a model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metriclode.functions.columns import value_with_max_weight
from metriclode.functions.metric_rules import metric_type
from metriclode.functions.sql_tables import split_table_path
from metriclode.operators import consolidation, metrics, standardization
from metriclode.operators.dashboards import SUMMARY_FACTS, summarize_dashboards
from metriclode.operators.skew import skew_safe_join
from metriclode.operators.statements import materialize_facts
from metriclode.settings import DEFAULTS
from metriclode.sources.workspace import materialize


def build_metric_catalog(
    statements: DataFrame,
    report_names: DataFrame,
    keywords: DataFrame,
    min_core_dashboards: int = DEFAULTS.min_core_dashboards,
) -> dict[str, DataFrame]:
    """Identify, consolidate and standardize the metrics in each report's counted statements.

    The SQL is parsed once. The tables have the same names and main columns as the model's output.
    """
    extra_facts = ["metric_items", "is_risky", "reads_whole_table"]
    facts = materialize_facts(statements, *SUMMARY_FACTS, *extra_facts)
    # Summaries are joined onto every metric row, so drop the full source list to keep them small.
    summaries = summarize_dashboards(facts, report_names, keywords).drop(
        "primary_data_sources"
    )
    summaries = materialize(summaries)
    dashboards = summaries.select("dashboard_id", "dashboard_name", "business_domain")
    enriched_metrics = skew_safe_join(
        _build_variants(facts), summaries, "dashboard_id", spread_by=["metric_id"]
    )
    variants = materialize(project_metrics(enriched_metrics))
    consolidated = materialize(_consolidate(variants))
    recommendations = materialize(
        _standardize(consolidated, dashboards, min_core_dashboards)
    )
    return {
        "dashboards": dashboards,
        "metrics": variants,
        "consolidated_metrics": consolidated,
        "dashboard_analysis": consolidation.build_governance_report(variants),
        "domain_recommendations": recommendations,
    }


def project_metrics(enriched_metrics: DataFrame) -> DataFrame:
    """Drop the name and domain columns, which are stored in the dashboard table."""
    return enriched_metrics.drop("dashboard_name", "business_domain")


def _build_variants(facts: DataFrame) -> DataFrame:
    """Build one row per metric variant with its name, description and governance issue.

    The source table is taken from the variant's most frequently run statement.
    """
    non_nested_item = F.struct(
        "metric_id", "metric_sql_core", F.lit(False).alias("nested_column")
    )
    is_exact = F.col("reads_whole_table") & F.array_contains(
        "metric_items", non_nested_item
    )
    source = F.get("sources", 0)
    origin = F.struct(
        "log_rows", source.alias("source_table"), is_exact.alias("sql_logic_exact")
    )
    variants = (
        metrics.explode_metrics(facts)
        .groupBy(*metrics.METRIC_KEY)
        .agg(
            F.sum("log_rows").alias("log_rows"),
            F.bool_or("is_risky").alias("risky_query"),
            F.max(F.when(source.isNotNull(), origin)).alias("origin"),
        )
        .select("*", "origin.source_table", "origin.sql_logic_exact")
        .drop("origin")
    )
    table_path_columns = split_table_path(F.col("source_table"))
    return (
        variants.transform(metrics.describe_metrics)
        .transform(metrics.assign_base_metric)
        .transform(metrics.with_governance_issue)
        .transform(metrics.with_sql_logic)
        .withColumns(table_path_columns)
        .select(
            F.col("report_id").alias("dashboard_id"),
            "metric_id",
            "base_metric_id",
            "metric_name",
            "business_description",
            *table_path_columns,
            "metric_sql_core",
            "sql_logic",
            "sql_logic_exact",
            "governance_issue",
            "log_rows",
        )
    )


def _consolidate(variants: DataFrame) -> DataFrame:
    """Keep the most frequently run calculation per dashboard and concept, with full lineage."""
    key = consolidation.CONCEPT_KEY
    sql_core = F.col("metric_sql_core").alias("consolidated_sql_core")
    calculations = variants.groupBy(*key, sql_core).agg(
        F.sum("log_rows").alias("log_rows"),
        value_with_max_weight("metric_name", "log_rows").alias("metric_name"),
        F.min("business_description").alias("business_description"),
    )
    definition_columns = [
        "consolidated_sql_core",
        "metric_name",
        "business_description",
    ]
    top_calculations = calculations.groupBy(*key).agg(
        F.min(F.struct(-F.col("log_rows"), *definition_columns)).alias("kept")
    )
    return top_calculations.join(
        consolidation.build_metric_lineage(variants), key
    ).select(
        *key,
        consolidation.consolidated_metric_id().alias("consolidated_metric_id"),
        *(f"kept.{name}" for name in definition_columns),
        "variant_count",
        "source_metric_ids",
        "data_sources",
    )


def _standardize(
    consolidated: DataFrame, dashboards: DataFrame, min_dashboards: int
) -> DataFrame:
    domain_metrics = skew_safe_join(
        consolidated, dashboards, "dashboard_id", spread_by=["base_metric_id"]
    )
    definitions = domain_metrics.withColumnRenamed("consolidated_sql_core", "logic")
    usage = (
        definitions.groupBy(*standardization.DEFINITION_KEY)
        .agg(
            F.count_distinct("dashboard_id").alias("dashboard_count"),
            F.sum("variant_count").alias("variant_count"),
        )
        .withColumn(
            "metric_type", metric_type(F.col("dashboard_count"), min_dashboards)
        )
    )
    wording = standardization.get_most_common_wording(definitions)
    return standardization.build_library_entries(
        usage, wording, "dashboard_count", "variant_count"
    )
