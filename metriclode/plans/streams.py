"""Streaming jobs that read log files from landing directories and return their stored output.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from metriclode.settings import DEFAULTS, Settings
from metriclode.sources.tables import read_table, read_view_log, get_table_location
from metriclode.sources.workspace import resolve_output_folder
from metriclode.streaming import jobs, predictions, runner, views


@dataclass(frozen=True)
class Feed:
    """Location and trigger options for a streaming file source.

    Attributes:
        landing_dir: Root directory whose log directories receive new files. Defaults to
            ``data_dir``.
        files_per_batch: Maximum number of files per micro-batch.
        every: Trigger interval, such as ``"5 minutes"``, for running indefinitely. If unset, the
            job processes the available files and stops.
    """

    landing_dir: str | None = None
    files_per_batch: int | None = None
    every: str | None = None

    def views(
        self, spark: SparkSession, data_dir: str, settings: Settings
    ) -> DataFrame:
        """Read the view log as a stream."""
        path = get_table_location(self.landing_dir or data_dir, "view_log")
        return runner.stream_views(spark, path, settings, self.files_per_batch)

    def deliveries(
        self, spark: SparkSession, data_dir: str, settings: Settings
    ) -> DataFrame:
        """Read the flattened job log as a stream."""
        path = get_table_location(self.landing_dir or data_dir, "job_log")
        return runner.stream_jobs(spark, path, settings, self.files_per_batch)


DEFAULT_FILE_SOURCE = Feed()


def stream_job_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    feed: Feed = DEFAULT_FILE_SOURCE,
) -> DataFrame:
    """Flatten incoming audit log entries into a deduplicated table."""
    output_path = resolve_output_folder(spark, output_dir, "job-ingest")
    return jobs.ingest_jobs(
        feed.deliveries(spark, data_dir, settings), output_path, feed.every
    ).drain()


def stream_report_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    feed: Feed = DEFAULT_FILE_SOURCE,
) -> DataFrame:
    """Incrementally update each popular report's job sample, to avoid rescanning months of logs."""
    output_path = resolve_output_folder(spark, output_dir, "report-sample")
    job_stream = feed.deliveries(spark, data_dir, settings)
    views_df = read_view_log(spark, data_dir, settings)
    return jobs.sample_reports(
        job_stream, views_df, output_path, settings, feed.every
    ).drain()


def stream_daily_report_cost(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    feed: Feed = DEFAULT_FILE_SOURCE,
) -> DataFrame:
    """Aggregate daily cost per dashboard, updating past days with late-arriving entries."""
    output_path = resolve_output_folder(spark, output_dir, "daily-cost")
    job_stream = feed.deliveries(spark, data_dir, settings)
    return jobs.aggregate_daily_cost(job_stream, output_path, feed.every).drain()


def stream_new_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    feed: Feed = DEFAULT_FILE_SOURCE,
) -> DataFrame:
    """Detect metrics in incoming SQL that are not yet in the saved catalog."""
    output_path = resolve_output_folder(spark, output_dir, "new-metrics")
    job_stream = feed.deliveries(spark, data_dir, settings)
    saved_metrics_df = read_table(spark, data_dir, "saved_metrics")
    return jobs.detect_new_metrics(
        job_stream, saved_metrics_df, output_path, feed.every
    ).drain()


def stream_popular_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    feed: Feed = DEFAULT_FILE_SOURCE,
) -> DataFrame:
    """Track each report's viewers, and record when it reached the popularity threshold."""
    output_path = resolve_output_folder(spark, output_dir, "popular-reports")
    view_stream = feed.views(spark, data_dir, settings)
    return views.track_popular_reports(
        view_stream, output_path, settings.min_viewers, feed.every
    ).drain()


def stream_view_job_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    feed: Feed = DEFAULT_FILE_SOURCE,
) -> DataFrame:
    """Join each view event to the jobs that the same user ran on that report shortly after."""
    output_path = resolve_output_folder(spark, output_dir, "view-job-matches")
    view_stream = feed.views(spark, data_dir, settings)
    job_stream = feed.deliveries(spark, data_dir, settings)
    return views.match_views_to_jobs(
        view_stream, job_stream, output_path, every=feed.every
    ).drain()


def stream_prediction_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = DEFAULT_FILE_SOURCE,
) -> DataFrame:
    """Classify the lines of prediction shards arriving in ``data_dir`` and count them by status."""
    output_path = resolve_output_folder(spark, output_dir, "prediction-lines")
    landing_dir = feed.landing_dir or data_dir
    responses = predictions.stream_prediction_shards(
        spark, landing_dir, output_path, feed.files_per_batch, feed.every
    )
    return predictions.count_lines_by_status(responses)
