"""Mine all logged SQL for metrics, source tables and scores, without using an LLM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metriclode.operators import dashboards, history, metrics, statements
from metriclode.operators.jobs import filter_labelled_jobs
from metriclode.operators.reports import get_report_names
from metriclode.plans.inputs import (
    load_facts,
    load_jobs,
    load_sample,
    load_statements,
    load_views,
)
from metriclode.settings import DEFAULTS, Settings
from metriclode.sources.sizes import materialize_if_large
from metriclode.sources.tables import read_table


def canonicalize_queries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Normalize logged queries for comparison, and flag malformed SQL."""
    return statements.canonicalize_queries(load_jobs(spark, data_dir, settings))


def sample_query_shapes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select each report's most frequent query shapes, ignoring differences in literal values."""
    facts = load_facts(spark, data_dir, settings, "query_shape")
    return statements.sample_query_shapes(facts, settings.sample_size)


def identify_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every distinct metric variant that each dashboard computes."""
    facts = load_facts(spark, data_dir, settings, "metrics")
    return metrics.identify_metrics(facts)


def assign_base_metric(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign a shared base metric ID to time-period variants of the same concept."""
    return metrics.assign_base_metric(
        identify_metrics(spark, data_dir, settings).drop("log_rows")
    )


def describe_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Generate a display name and a one-sentence definition for each metric."""
    return metrics.describe_metrics(
        identify_metrics(spark, data_dir, settings).drop("log_rows")
    )


def flag_governance_issues(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each metric as hard-coded logic, an anti-pattern, or free of issues."""
    facts = load_facts(spark, data_dir, settings, "metrics", "is_risky")
    return metrics.flag_governance_issues(facts)


def hardcoded_value_inventory(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List string literals in metric definitions, with counts of dependent metrics and reports."""
    return metrics.build_hardcoded_value_inventory(
        identify_metrics(spark, data_dir, settings)
    )


def build_metric_sql(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Generate a standalone query for each metric against its primary table."""
    facts = load_facts(spark, data_dir, settings, *metrics.METRIC_SQL_FACTS)
    return metrics.build_metric_sql(facts)


def extract_source_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the warehouse tables that each dashboard reads."""
    facts = load_facts(spark, data_dir, settings, "sources")
    return metrics.extract_source_tables(facts)


def classify_business_domain(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each dashboard a business domain from keywords in its title and table names."""
    return dashboards.classify_business_domain(
        filter_labelled_jobs(load_jobs(spark, data_dir, settings))
        .select("report_id")
        .distinct(),
        get_report_names(load_views(spark, data_dir, settings)),
        extract_source_tables(spark, data_dir, settings),
        read_table(spark, data_dir, "domain_keywords"),
    )


def score_complexity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each dashboard's SQL from 1 to 10 by its functions, joins, windows and CASE logic."""
    facts = load_facts(spark, data_dir, settings, *dashboards.COMPLEXITY_FACTS)
    return dashboards.score_complexity(facts)


def infer_date_grain(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer the most frequently used date grain in each dashboard's SQL."""
    facts = load_facts(spark, data_dir, settings, "date_units")
    return dashboards.infer_date_grain(facts)


def summarize_dashboards(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each dashboard's sources, domain, grain, metrics and scores."""
    statement_counts = load_statements(spark, data_dir, settings)
    return dashboards.summarize_dashboards(
        statements.materialize_facts(statement_counts, *dashboards.SUMMARY_FACTS),
        materialize_if_large(get_report_names(load_views(spark, data_dir, settings))),
        read_table(spark, data_dir, "domain_keywords"),
    )


def mining_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each dashboard's metric extraction coverage and how many metrics were sampled."""
    return metrics.compute_mining_coverage(
        load_jobs(spark, data_dir, settings), load_sample(spark, data_dir, settings)
    )


def metric_definition_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the version history (SCD Type 2) of each named metric's calculation."""
    return history.build_metric_definition_history(load_jobs(spark, data_dir, settings))
