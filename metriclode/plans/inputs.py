"""Shared input loaders for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metriclode.functions.audit import lookback_cutoff
from metriclode.operators import (
    answers,
    jobs,
    reports,
    sampling,
    standardization,
    statements,
)
from metriclode.operators.skew import repartition_small_scan
from metriclode.settings import Settings
from metriclode.sources.tables import read_job_log, read_table, read_view_log
from metriclode.sources.templates import prompt_template, read_prompt_file


def load_views(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Load the view log and add a ``report_id`` column."""
    view_log = read_view_log(spark, data_dir, settings)
    return reports.with_report_id(view_log, settings.report_prefixes)


def load_jobs(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Load the job log, flattened to one row per delivered log record."""
    job_log = read_job_log(spark, data_dir, settings)
    return jobs.flatten_job_log(job_log, settings.job_paths, settings.label_key)


def load_recent_jobs(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load the job log records within the lookback window, pruning older partitions."""
    job_log = read_job_log(spark, data_dir, settings)
    if settings.job_date_column:
        cutoff = lookback_cutoff(settings.months, settings.as_of)
        job_log = job_log.filter(F.col(settings.job_date_column) >= cutoff)
    job_records = jobs.flatten_job_log(job_log, settings.job_paths, settings.label_key)
    return jobs.filter_recent_jobs(job_records, settings.months, settings.as_of)


def load_recent_logs(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Load the extraction inputs: the full view log and the recent job log records."""
    return load_views(spark, data_dir, settings), load_recent_jobs(
        spark, data_dir, settings
    )


def load_logs(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Load the view log and the job log."""
    return load_views(spark, data_dir, settings), load_jobs(spark, data_dir, settings)


def load_sample(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    owners: DataFrame | None = None,
) -> DataFrame:
    """Load a sample of recent jobs for the popular reports."""
    views, job_records = load_recent_logs(spark, data_dir, settings)
    return sampling.sample_popular_report_jobs(views, job_records, settings, owners)


def load_statements(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load each report's distinct statements with their log row counts."""
    return statements.count_report_statements(load_jobs(spark, data_dir, settings))


def load_facts(
    spark: SparkSession, data_dir: str, settings: Settings, *names: str
) -> DataFrame:
    """Load the well-formed statements with the requested fact columns."""
    return statements.with_facts(load_statements(spark, data_dir, settings), *names)


def load_predictions(
    spark: SparkSession, data_dir: str, stage: str | None = None
) -> DataFrame:
    """Load the recorded model responses, optionally filtered by stage."""
    predictions = read_table(spark, data_dir, "predictions")
    if stage is not None:
        predictions = predictions.filter(F.col("stage") == stage)
    return repartition_small_scan(predictions)


def load_triaged(
    spark: SparkSession, data_dir: str, stage: str | None = None
) -> DataFrame:
    """Load the recorded model responses with their triage status."""
    predictions = load_predictions(spark, data_dir, stage)
    return answers.triage_responses(answers.with_response_text(predictions))


def load_usable(
    spark: SparkSession, data_dir: str, stage: str | None = None
) -> DataFrame:
    """Load the recorded model responses that can be parsed."""
    return answers.filter_usable_responses(load_triaged(spark, data_dir, stage))


def load_saved_catalog(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the dashboards, metrics and consolidated metrics saved by previous runs."""
    table_names = ("saved_dashboards", "saved_metrics", "saved_consolidated")
    return [read_table(spark, data_dir, name) for name in table_names]


def load_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved consolidated metrics with their SQL logic and business domains."""
    return standardization.build_domain_definitions(
        read_table(spark, data_dir, "saved_consolidated"),
        read_table(spark, data_dir, "saved_dashboards"),
    )


def load_template(
    spark: SparkSession, data_dir: str, stage: str, settings: Settings
) -> str:
    """Load a stage's prompt from ``settings.prompt_dir`` if set, else from the template table."""
    if settings.prompt_dir is not None:
        return read_prompt_file(settings.prompt_dir, stage)
    return prompt_template(read_table(spark, data_dir, "prompt_templates"), stage)
