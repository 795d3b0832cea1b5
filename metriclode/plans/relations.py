"""Near-duplicate detection, dashboard and metric grouping, and table and column lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metriclode.operators import column_lineage, lineage, relations
from metriclode.operators.metrics import METRIC_SQL_FACTS, build_metric_sql
from metriclode.operators.reports import build_report_directory
from metriclode.plans.inputs import load_facts, load_jobs, load_statements, load_views
from metriclode.settings import DEFAULTS, Settings
from metriclode.sources.tables import read_table


def near_duplicate_dashboards(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Find the pairs of dashboards that compute nearly the same metrics from the same tables."""
    metric_sql = build_metric_sql(
        load_facts(spark, data_dir, settings, *METRIC_SQL_FACTS)
    )
    return relations.find_near_duplicate_dashboards(metric_sql, min_similarity)


def redundant_dashboards(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find dashboards that could be retired because one with more views covers their metrics."""
    metric_sql = build_metric_sql(
        load_facts(spark, data_dir, settings, *METRIC_SQL_FACTS)
    )
    directory = build_report_directory(load_views(spark, data_dir, settings))
    return relations.find_redundant_dashboards(metric_sql, directory)


def report_copy_families(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group dashboards that were copied from one another, based on shared chart queries."""
    return relations.group_report_copies(load_statements(spark, data_dir, settings))


def metric_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group base metric IDs that the model named inconsistently, based on shared SQL logic."""
    return relations.group_metric_families(read_table(spark, data_dir, "saved_metrics"))


def upstream_table_lineage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Trace each dashboard's sources through logged load jobs to all upstream tables."""
    dependencies = lineage.extract_table_dependencies(
        load_jobs(spark, data_dir, settings)
    )
    return lineage.trace_upstream_tables(dependencies)


def trace_metric_columns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Trace each dashboard metric's column lineage through logged load jobs and renames."""
    metric_sql = build_metric_sql(
        load_facts(spark, data_dir, settings, *METRIC_SQL_FACTS)
    )
    load_outputs = column_lineage.extract_load_outputs(
        load_jobs(spark, data_dir, settings)
    )
    return column_lineage.trace_metric_columns(metric_sql, load_outputs)


def rank_source_tables(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    iterations: int = 20,
) -> DataFrame:
    """Rank warehouse tables by how much reporting depends on them, directly or transitively."""
    dependencies = lineage.extract_table_dependencies(
        load_jobs(spark, data_dir, settings)
    )
    return lineage.rank_source_tables(dependencies, iterations)


def unread_table_loads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find tables that are loaded repeatedly but have no downstream dashboard."""
    return lineage.find_unused_table_loads(load_jobs(spark, data_dir, settings))
