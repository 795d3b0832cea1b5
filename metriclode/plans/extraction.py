"""Extract a sample of the SQL run by popular dashboards from the view and job audit logs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metriclode.functions.audit import utc_midnight
from metriclode.operators import funnel, jobs, reports, sampling
from metriclode.plans.inputs import (
    load_jobs,
    load_logs,
    load_recent_logs,
    load_sample,
    load_views,
)
from metriclode.settings import DEFAULTS, Settings
from metriclode.sources import templates
from metriclode.sources.files import save_table
from metriclode.sources.filesystem import join_path
from metriclode.sources.keyed_table import KeyedTable
from metriclode.sources.sizes import materialize_if_large
from metriclode.sources.tables import read_job_log, read_table, read_view_log
from metriclode.sources.workspace import materialize, resolve_output_folder


def sample_popular_report_jobs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export a sorted, deterministic sample of each popular report's recent jobs."""
    # Materialize first: a global sort samples its input, which would otherwise be computed twice.
    sample = sampling.order_samples(
        materialize_if_large(load_sample(spark, data_dir, settings))
    )
    return save_table(
        sample,
        join_path(resolve_output_folder(spark, output_dir, "extraction"), "sample"),
    )


def sample_cleaned_report_jobs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sample each popular report's jobs after deduplicating users, reports and jobs."""
    return sampling.sample_cleaned_report_jobs(
        *load_logs(spark, data_dir, settings), settings
    )


def sample_jobs_at_random(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Draw a seeded, uniform random sample of each popular report's jobs."""
    return sampling.sample_jobs_at_random(
        *load_recent_logs(spark, data_dir, settings), settings
    )


def refresh_job_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the stored sample and return a diff that flags the reports to reanalyze.

    If no stored sample exists, it is first initialized from the logs as of the previous month end.
    """
    views, job_entries = load_logs(spark, data_dir, settings)
    new_sample = materialize(
        sampling.sample_popular_report_jobs(views, job_entries, settings)
    )
    folder = resolve_output_folder(spark, output_dir, "sample-refresh")
    sample_table = KeyedTable(
        spark, join_path(folder, "stored_sample"), new_sample.schema, ["report_id"]
    )
    if not sample_table.exists():
        month_start = settings.as_of.replace(day=1)
        sample_table.upsert(
            sampling.sample_popular_report_jobs(
                views.filter(F.col("event_time") < utc_midnight(month_start)),
                job_entries.filter(F.col("received_at") < utc_midnight(month_start)),
                replace(settings, as_of=month_start - timedelta(days=1)),
            )
        )
    old_sample = sample_table.read()
    sampling.replace_stored_sample(sample_table, new_sample)
    return sampling.compare_samples(old_sample, new_sample)


def extraction_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows, jobs and reports remaining after each extraction step."""
    return funnel.extraction_funnel(*load_logs(spark, data_dir, settings), settings)


def popular_reports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the report listings that meet the viewer threshold, grouped by title and owner."""
    return reports.get_popular_listings(
        read_view_log(spark, data_dir, settings), settings
    )


def report_directory(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each report's latest title and owner, with viewer, title, owner and URL counts."""
    return reports.build_report_directory(load_views(spark, data_dir, settings))


def owner_activity(
    spark: SparkSession, data_dir: str, sql_file: str | None = None
) -> DataFrame:
    """Run a SQL template on the view log for the listed owners; the default aggregates their usage.

    The template refers to the log as ``{view_log}`` and to the owner emails as
    ``@OWNER_ADDRESSES@``. The emails are passed as a table to prevent SQL injection.
    """
    return templates.run_sql_template(
        spark,
        sql_file or templates.BUNDLED_TEMPLATES / "owner_activity.sql",
        replacements={"@OWNER_ADDRESSES@": "SELECT email FROM {owners}"},
        tables={
            "view_log": read_view_log(spark, data_dir),
            "owners": reports.normalize_owner_emails(
                read_table(spark, data_dir, "owner_list")
            ),
        },
    )


def flatten_job_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save the nested job log as a flat table with user, report, timing, cost and SQL columns."""
    folder = resolve_output_folder(spark, output_dir, "flat-jobs")
    return save_table(
        load_jobs(spark, data_dir, settings), join_path(folder, "flat_jobs")
    )


def validate_job_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split the job log into clean and quarantined rows, and list each entry's data quality issues.

    A single pass writes both partitions, ``verdict=clean`` and ``verdict=quarantine``.
    """
    paths = settings.job_paths
    checked_df = jobs.with_quality_issues(
        read_job_log(spark, data_dir, settings), paths, settings.label_key
    )
    verdict = F.when(F.size("problems") > 0, "quarantine").otherwise("clean")
    path = join_path(
        resolve_output_folder(spark, output_dir, "job-validation"), "checked_job_log"
    )
    return (
        save_table(
            checked_df.withColumn("verdict", verdict), path, partition_by="verdict"
        )
        .filter(F.col("verdict") == "quarantine")
        .select(
            F.col(paths["entry_id"]).alias("entry_id"),
            F.explode("problems").alias("problem"),
        )
        .groupBy("entry_id", "problem")
        .agg(F.count("*").alias("log_rows"))
    )


def merge_job_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    load_starts: Sequence[date] | None = None,
) -> DataFrame:
    """Upsert the job log into a stored table with one current row per job.

    Args:
        load_starts: Start dates of the incremental loads, by ``received_at``, in ascending order.
            Defaults to a single boundary on the first day of the reporting month.
    """
    path = join_path(
        resolve_output_folder(spark, output_dir, "job-history"), "job_history"
    )
    remaining = load_jobs(spark, data_dir, settings)
    for start in (
        [settings.as_of.replace(day=1)] if load_starts is None else load_starts
    ):
        is_before_start = F.col("received_at") < utc_midnight(start)
        jobs.upsert_job_history(remaining.filter(is_before_start), path)
        remaining = remaining.filter(~is_before_start)
    return jobs.upsert_job_history(remaining, path).read()
