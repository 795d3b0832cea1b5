"""Exact and approximate dashboard cost and usage analytics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from metriclode.operators import cost, sketches, usage
from metriclode.operators.metrics import identify_metrics
from metriclode.operators.reports import build_report_directory
from metriclode.operators.statements import materialize_facts
from metriclode.plans.inputs import (
    load_facts,
    load_jobs,
    load_logs,
    load_statements,
    load_views,
)
from metriclode.settings import DEFAULTS, Settings
from metriclode.sources.files import save_table
from metriclode.sources.filesystem import join_path
from metriclode.sources.tables import read_table
from metriclode.sources.workspace import resolve_output_folder


def report_cost_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each dashboard's recent total cost, cost per viewer and cost rank per owner."""
    views_df, jobs_df = load_logs(spark, data_dir, settings)
    return cost.rank_reports_by_cost(
        jobs_df, build_report_directory(views_df), settings
    )


def domain_monthly_cost(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up dashboard job cost by business domain and month, with subtotals and a grand total."""
    return cost.domain_monthly_cost(
        load_jobs(spark, data_dir, settings),
        read_table(spark, data_dir, "saved_dashboards"),
    )


def repeated_query_cost(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each dashboard's cost for queries that had already run the same day."""
    return cost.compute_repeated_query_cost(load_jobs(spark, data_dir, settings))


def metric_cost(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate warehouse cost across metrics, to identify those worth precomputing."""
    return cost.compute_metric_cost(load_jobs(spark, data_dir, settings))


def reservation_peak_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the hourly load and peak concurrency of dashboard jobs per reservation."""
    return cost.compute_reservation_peak_load(load_jobs(spark, data_dir, settings))


def unviewed_running_reports(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    idle_days: int = 90,
) -> DataFrame:
    """Find dashboards that still run jobs but have had no views in the last ``idle_days`` days."""
    views_df, jobs_df = load_logs(spark, data_dir, settings)
    return cost.find_unviewed_running_reports(
        jobs_df, views_df, settings.as_of - timedelta(days=idle_days)
    )


def attribute_jobs_to_views(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    max_delay_seconds: int = 60,
) -> DataFrame:
    """Attribute each job to its triggering view, to separate interactive load from refreshes."""
    views_df, jobs_df = load_logs(spark, data_dir, settings)
    return usage.attribute_jobs_to_views(jobs_df, views_df, max_delay_seconds)


def metric_audience(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count distinct viewers per metric, to prioritize standardization."""
    facts_df = load_facts(spark, data_dir, settings, "metrics")
    metrics_df = identify_metrics(facts_df)
    return usage.compute_metric_audience(
        metrics_df, load_views(spark, data_dir, settings)
    )


def source_table_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each source table's downstream impact on dashboards, metrics and viewers."""
    facts_df = materialize_facts(
        load_statements(spark, data_dir, settings), "sources", "metrics"
    )
    return usage.compute_source_table_impact(
        facts_df, load_views(spark, data_dir, settings)
    )


def approx_report_viewers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct viewers per report without materializing the set of viewers."""
    return sketches.approx_report_viewers(load_views(spark, data_dir, settings))


def approx_rolling_audience(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    days: int = 28,
) -> DataFrame:
    """Save daily viewer sketches per domain, and estimate daily and rolling distinct viewers."""
    daily_sketches_df = sketches.build_daily_audience_sketches(
        load_views(spark, data_dir, settings),
        read_table(spark, data_dir, "saved_dashboards"),
    )
    path = join_path(
        resolve_output_folder(spark, output_dir, "audience"), "daily_audience_sketches"
    )
    return sketches.estimate_rolling_audience(save_table(daily_sketches_df, path), days)


def approx_runtime_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate query runtime percentiles per dashboard."""
    return sketches.approx_runtime_percentiles(load_jobs(spark, data_dir, settings))


def approx_heavy_query_shapes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    min_share: float = 0.002,
) -> DataFrame:
    """Find the most frequent query shapes (heavy hitters), as candidates for precomputed tables."""
    return sketches.approx_heavy_query_shapes(
        load_jobs(spark, data_dir, settings), min_share
    )
