"""Helpers for reading logs as streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from metriclode import schemas
from metriclode.operators.jobs import flatten_job_log
from metriclode.operators.reports import with_report_id
from metriclode.settings import DEFAULTS, Settings
from metriclode.sources.filesystem import join_path
from metriclode.sources.workspace import configured, materialize, scratch_scope

# Keep state on executor disks and checkpoint only the changelog of each micro-batch.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query and a callable that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def drain(self) -> DataFrame:
        """Wait for the query to terminate, then return its output."""
        self.query.awaitTermination()
        return self.read()


def _read_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(str(input_dir))


def stream_views(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream view log files from a directory and add a ``report_id`` column."""
    views = _read_stream(spark, input_dir, schemas.VIEW_LOG, files_per_batch)
    return with_report_id(views, settings.report_prefixes)


def stream_jobs(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream nested job log files from a directory, flattened to one row per delivered entry."""
    paths = settings.job_paths
    job_log = _read_stream(
        spark, input_dir, schemas.job_log_schema(paths), files_per_batch
    )
    return flatten_job_log(job_log, paths, settings.label_key)


def start(
    writer: DataStreamWriter, output_dir: str, every: str | None
) -> StreamingQuery:
    """Start or resume a streaming query that is checkpointed under ``output_dir``.

    Args:
        every: Trigger interval, such as ``"5 minutes"``, for a query that runs indefinitely. If
            ``None``, the query processes the available data and stops.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return writer.trigger(**trigger).start(
        checkpointLocation=join_path(output_dir, "checkpoint")
    )


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    output_dir: str,
    every: str | None,
) -> StreamingQuery:
    """:func:`start` a query that passes each micro-batch and its tag to ``process_batch``.

    Scratch tables created during a micro-batch are removed when it ends.
    """
    return start(_build_batch_writer(stream, process_batch), output_dir, every)


def for_each_update(
    aggregates: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    output_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Like :func:`for_each_batch`, but pass an aggregation's updated groups to ``process_batch``.

    Spark's state store holds all groups and looks up only the updated ones. Its partition count is
    fixed by ``spark.sql.shuffle.partitions`` when the query first starts.
    """

    def materialize_and_process(updates_df: DataFrame, tag: str) -> None:
        # Evaluating the rows updates the state store, so they must be fully evaluated exactly once.
        materialized_df = materialize(updates_df)
        # Spark disables AQE for stateful queries, but the materialized rows do not access state.
        with configured(
            materialized_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            process_batch(materialized_df, tag)

    with configured(aggregates.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        return start(
            _build_batch_writer(aggregates, materialize_and_process).outputMode(
                "update"
            ),
            output_dir,
            every,
        )


def _build_batch_writer(
    stream: DataFrame, process_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, f"batch{batch_id}")

    return stream.writeStream.foreachBatch(handle_batch)
