"""Route batch prediction responses as shards arrive, without waiting for the whole batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metriclode.operators.answers import triage_responses, with_usability_status
from metriclode.sources.filesystem import join_path
from metriclode.sources.prediction_files import ShardStreamSource
from metriclode.streaming.runner import RunningJob, start

# Polling for the journal's next manifest takes a single storage request, unlike listing the shards.
_JOURNAL_POLL_INTERVAL = "250 milliseconds"


def stream_prediction_shards(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Run or resume :func:`route_prediction_lines` on prediction shards and return the answers.

    Args:
        every: Interval, such as ``"5 minutes"``, at which to poll for new shards until the query
            is stopped. If omitted, only the currently available shards are processed.
    """
    poll_seconds = every and _parse_interval_seconds(spark, every)
    source = ShardStreamSource(spark, landing_dir, join_path(output_dir, "journal"))
    job = route_prediction_lines(source.stream(), output_dir, _JOURNAL_POLL_INTERVAL)
    try:
        while True:
            job.query.processAllAvailable()
            for _ in source.admit_waves(files_per_batch):
                job.query.processAllAvailable()
            if not poll_seconds or job.query.awaitTermination(poll_seconds):
                return job.read()
    finally:
        job.query.stop()


def _parse_interval_seconds(spark: SparkSession, interval: str) -> float:
    """Parse a Spark interval string into seconds, with a minimum of one millisecond."""
    end_time = F.timestamp_millis(F.lit(0)) + F.lit(interval).cast("interval")
    return max(spark.range(1).select(F.unix_millis(end_time)).first()[0], 1) / 1_000


def route_prediction_lines(
    lines: DataFrame, output_dir: str, every: str | None = None
) -> RunningJob:
    """Append usable answers to ``answers/verdict=usable`` and the rest to ``verdict=rejected``.

    Rejected lines keep their file, raw text and reason. The file sink records which files belong to
    finished batches, so read the table at ``answers`` and filter on ``verdict``.

    Args:
        lines: The :meth:`ShardInbox.stream` of a folder in which the second level of subfolders is
            named after the stages.
    """
    with_stage_df = lines.withColumn("stage", F.get(F.split("file_path", "/"), 1))
    status = F.when(F.col("is_broken"), "broken_line").otherwise(F.col("status"))
    triaged_df = (
        triage_responses(with_stage_df)
        .withColumn("status", status)
        .drop("is_broken", "document")
    )
    classified_df = with_usability_status(triaged_df)
    path = join_path(output_dir, "answers")
    writer = (
        classified_df.writeStream.format("parquet")
        .partitionBy("verdict")
        .option("path", path)
    )
    reader = lines.sparkSession.read.schema(classified_df.schema)
    return RunningJob(start(writer, output_dir, every), lambda: reader.parquet(path))


def count_lines_by_status(answers: DataFrame) -> DataFrame:
    """Count lines by file, status and stage."""
    return answers.groupBy("file_path", "status", "stage").agg(
        F.count("*").alias("line_count")
    )
