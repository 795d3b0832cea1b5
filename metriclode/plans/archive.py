"""Archive the audit logs as partitioned or bucketed tables and run the extraction on them."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metriclode.functions.audit import lookback_cutoff, utc_date
from metriclode.operators import reports, sampling
from metriclode.operators.skew import skew_safe_join
from metriclode.plans import extraction
from metriclode.plans.inputs import load_recent_jobs, load_recent_logs
from metriclode.settings import DEFAULTS, Settings
from metriclode.sources.bucketed_table import BucketedTable
from metriclode.sources.filesystem import join_path
from metriclode.sources.log_archive import LOG_DATE, LogArchive
from metriclode.sources.tables import read_job_log, read_view_log
from metriclode.sources.workspace import resolve_output_folder


def archive_audit_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    table_prefix: str | None = None,
    load_starts: Sequence[datetime] | None = None,
) -> DataFrame:
    """Load both logs into date-partitioned tables and export a job sample from those tables.

    Returns one row per log and date partition, with its row count, whether the extraction scans
    it, and how many of its rows the extraction uses.

    Args:
        table_prefix: Prefix for the ``view_log`` and ``job_log`` table names, which may include a
            database. Derived from the output folder by default.
        load_starts: Start timestamps of the incremental loads, in ascending order. Defaults to a
            single boundary at noon UTC on the first day of the reporting month.
    """
    folder = resolve_output_folder(spark, output_dir, "log-archive")
    paths = settings.job_paths
    if table_prefix is None:
        table_prefix = _derive_table_prefix(folder)
    if load_starts is None:
        load_starts = [datetime.combine(settings.as_of.replace(day=1), time(12), UTC)]

    def archive_log(
        log_df: DataFrame, name: str, timestamp_col: str, *key_cols: str
    ) -> str:
        archive = LogArchive(
            table_prefix + name, join_path(folder, name), timestamp_col, key_cols
        )
        for start in load_starts:
            archive.add(log_df.filter(F.col(timestamp_col) < start))
            log_df = log_df.filter(F.col(timestamp_col) >= start)
        archive.add(log_df)
        return archive.table

    views = read_view_log(spark, data_dir, settings)
    jobs = read_job_log(spark, data_dir, settings)
    entry_id_col = paths["entry_id"]
    received_at_col = paths["received_at"]
    archive_settings = replace(
        settings,
        view_log=archive_log(views, "view_log", "event_time", "event_id"),
        job_log=archive_log(
            jobs, "job_log", received_at_col, entry_id_col, received_at_col
        ),
        job_date_column=LOG_DATE,
    )
    extraction.sample_popular_report_jobs(spark, data_dir, folder, archive_settings)
    return _summarize_daily_usage(spark, data_dir, archive_settings)


def bucket_report_jobs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    table_prefix: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write eligible jobs to a table bucketed by report and join it to the report listings.

    Joins to ``report_jobs`` on ``report_id``, including later ones, shuffle only the other side.

    Args:
        table_prefix: Prefix for the table name. Derived from the output folder by default.
        buckets: Number of buckets. Defaults to the session's number of shuffle partitions.
    """
    folder = resolve_output_folder(spark, output_dir, "bucketed-jobs")
    name = (
        _derive_table_prefix(folder) if table_prefix is None else table_prefix
    ) + "report_jobs"
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = join_path(folder, "report_jobs")
    table = BucketedTable(name, path, "report_id", ["entry_id"], buckets)
    views, job_entries = load_recent_logs(spark, data_dir, settings)
    popular_listings, users = sampling.get_popular_listings_and_users(views, settings)
    table.replace(sampling.filter_eligible_jobs(job_entries, users, settings))
    return sampling.project_sampled_jobs(
        sampling.join_report_listings(table, popular_listings)
    )


def _derive_table_prefix(folder: str) -> str:
    return f"archive_{hashlib.sha256(folder.encode()).hexdigest()[:12]}_"


def _summarize_daily_usage(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    def count_by_day(
        name: str, log_df: DataFrame, used_df: DataFrame, in_window: Column
    ) -> DataFrame:
        used_counts = used_df.groupBy(LOG_DATE).agg(F.count("*").alias("used_rows"))
        return (
            log_df.groupBy(F.lit(name).alias("log_name"), LOG_DATE)
            .agg(F.count("*").alias("log_rows"))
            .join(used_counts, LOG_DATE, "left")
            .select(
                "log_name",
                LOG_DATE,
                "log_rows",
                in_window.alias("in_window"),
                "used_rows",
            )
            .fillna({"used_rows": 0})
        )

    views = read_view_log(spark, data_dir, settings)
    jobs = read_job_log(spark, data_dir, settings)
    popular_listings, users = sampling.get_popular_listings_and_users(views, settings)
    eligible_jobs = sampling.filter_eligible_jobs(
        load_recent_jobs(spark, data_dir, settings), users, settings
    )
    used_jobs = skew_safe_join(
        eligible_jobs,
        popular_listings.select("report_id"),
        "report_id",
        "left_semi",
        ["entry_id"],
    ).withColumn(LOG_DATE, utc_date("received_at"))
    used_views = reports.filter_popular_report_views(views, popular_listings)
    is_recent = F.col(LOG_DATE) >= lookback_cutoff(settings.months, settings.as_of)
    daily_view_counts = count_by_day("view_log", views, used_views, F.lit(True))
    return daily_view_counts.union(count_by_day("job_log", jobs, used_jobs, is_recent))
