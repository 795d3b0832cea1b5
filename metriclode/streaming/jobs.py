"""Streaming jobs that incrementally update tables from the warehouse's audit log.

``job_events`` is the output of :func:`metriclode.streaming.runner.stream_jobs`. Each job needs its
own ``output_dir`` and resumes from it; for ``every`` see :func:`metriclode.streaming.runner.start`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metriclode.functions.audit import utc_date
from metriclode.operators import sampling
from metriclode.operators.cost import BILLING_COLUMNS, cost_aggregates
from metriclode.operators.jobs import filter_labelled_jobs, filter_recent_jobs
from metriclode.operators.metrics import explode_metrics
from metriclode.operators.skew import skew_safe_join
from metriclode.operators.standardization import with_logic
from metriclode.operators.statements import with_facts
from metriclode.settings import DEFAULTS, Settings
from metriclode.sources.filesystem import join_path
from metriclode.sources.keyed_table import (
    AggregateTable,
    AppendTable,
    KeyedTable,
    hash_partitioning,
    range_partitioning,
)
from metriclode.sources.workspace import materialize
from metriclode.streaming.runner import RunningJob, for_each_batch

_ENTRIES_PER_PARTITION = 1 << 22
_DAYS_PER_PARTITION = 7


def ingest_jobs(
    job_events: DataFrame, output_dir: str, every: str | None = None
) -> RunningJob:
    """Ingest audit entries into a flat table, keeping the earliest received row per ``entry_id``."""
    path = join_path(output_dir, "entries")
    partitioning = range_partitioning("entry_id", _ENTRIES_PER_PARTITION)
    entries_table = KeyedTable(
        job_events.sparkSession, path, job_events.schema, ["entry_id"], partitioning
    )

    def keep_earliest(stored: Column, incoming: Column) -> Column:
        return F.when(
            incoming["received_at"] < stored["received_at"], incoming
        ).otherwise(stored)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        earliest_row = F.min_by(
            F.struct(*batch_df.drop("entry_id").columns), "received_at"
        ).alias("first")
        deduplicated_df = (
            batch_df.groupBy("entry_id").agg(earliest_row).select("entry_id", "first.*")
        )
        entries_table.merge(deduplicated_df, keep_earliest, tag, near=batch_df)

    return RunningJob(
        for_each_batch(job_events, process_batch, output_dir, every), entries_table.read
    )


def sample_reports(
    job_events: DataFrame,
    views: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> RunningJob:
    """Maintain a job sample for each popular report, given the view log as a static table.

    Resampling a union of samples is equivalent to sampling the full input, so each micro-batch is
    merged only with its reports' stored samples. Only reports whose sample changed are upserted.
    """
    popular_df, users_df = map(
        materialize, sampling.get_popular_listings_and_users(views, settings)
    )
    recent_df = filter_labelled_jobs(
        filter_recent_jobs(job_events, settings.months, settings.as_of)
    )
    columns = [*sampling.SAMPLE_COLUMNS, "sample_key"]
    schema = (
        sampling.sample_pairs(recent_df, popular_df, settings).select(*columns).schema
    )
    path = join_path(output_dir, "sample")
    sample_table = KeyedTable(
        views.sparkSession, path, schema, ["report_id"], hash_partitioning("report_id")
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        eligible_df = sampling.filter_jobs_by_known_viewers(
            batch_df, users_df, settings.fold_case
        )
        incoming_df = sampling.sample_pairs(eligible_df, popular_df, settings).select(
            *columns
        )
        stored_df = sample_table.read(near=batch_df.select("report_id").distinct())
        candidates_df = incoming_df.withColumn("is_new", F.lit(True)).unionByName(
            stored_df.withColumn("is_new", F.lit(False))
        )
        has_changed = F.bool_or("is_new").over(Window.partitionBy("report_id"))
        sampled_df = sampling.sample_per_report(candidates_df, settings.sample_size)
        sample_table.upsert(
            sampled_df.withColumn("has_changed", has_changed).filter("has_changed"),
            tag=tag,
        )

    query = for_each_batch(recent_df, process_batch, output_dir, every)
    return RunningJob(query, lambda: sampling.project_sampled_jobs(sample_table.read()))


def aggregate_daily_cost(
    job_events: DataFrame, output_dir: str, every: str | None = None
) -> RunningJob:
    """Maintain the daily cost of each report, updating past days when entries arrive late.

    Previously unseen entries are stored first, then added to the totals for their job dates.
    """
    spark = job_events.sparkSession
    finished_df = job_events.dropna(subset=["report_id", "start_time", "end_time"])
    charges_df = finished_df.select(
        "entry_id", "report_id", "start_time", *BILLING_COLUMNS
    )
    key_columns = ["report_id", "job_date"]

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        dated_df = df.withColumn("job_date", utc_date("start_time"))
        return dated_df.groupBy(*key_columns).agg(*cost_aggregates("entry_count"))

    def merge_totals(stored: Column, incoming: Column) -> Column:
        total = stored
        for name in ("entry_count", "billed_bytes", "slot_ms"):
            total = total.withField(name, stored[name] + incoming[name])
        return total

    entry_partitioning = range_partitioning("entry_id", _ENTRIES_PER_PARTITION)
    date_partitioning = range_partitioning(
        "job_date", _DAYS_PER_PARTITION, F.unix_date("job_date")
    )
    entries_path = join_path(output_dir, "entries")
    cost_path = join_path(output_dir, "daily_cost")
    entries_table = AppendTable(
        spark, entries_path, charges_df.schema, charges_df.columns, entry_partitioning
    )
    cost_table = KeyedTable(
        spark,
        cost_path,
        aggregate_by_day(charges_df).schema,
        key_columns,
        date_partitioning,
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        entries_table.insert_new(batch_df.distinct(), tag, near=batch_df)
        increments_df = aggregate_by_day(entries_table.last_load())
        cost_table.merge(increments_df, merge_totals, tag, near=increments_df)

    return RunningJob(
        for_each_batch(charges_df, process_batch, output_dir, every), cost_table.read
    )


def detect_new_metrics(
    job_events: DataFrame,
    saved_metrics: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> RunningJob:
    """Maintain a table of metrics that appear in report queries but not in the saved catalogue.

    Each micro-batch writes first-seen and last-seen timestamps without reading earlier results.
    """
    key_columns = ["report_id", "metric_sql_core"]
    saved_df = saved_metrics.select(
        F.col("dashboard_id").alias("report_id"), "metric_sql_core"
    )
    logic_df = with_logic(saved_df.distinct(), "metric_sql_core").select(
        "report_id", "logic"
    )
    known_metrics_df = materialize(logic_df.toDF(*key_columns))
    known_reports_df = materialize(
        saved_df.select("report_id", F.lit(False).alias("report_is_new")).distinct()
    )

    def build_time_range_aggs(first_col: str, last_col: str) -> list[Column]:
        return [
            F.min(first_col).alias("first_seen"),
            F.max(last_col).alias("last_seen"),
        ]

    merge_aggs = [
        *build_time_range_aggs("first_seen", "last_seen"),
        F.bool_and("report_is_new").alias("report_is_new"),
    ]
    findings_table = AggregateTable(
        saved_df.sparkSession,
        join_path(output_dir, "findings"),
        """report_id string, metric_sql_core string, first_seen timestamp, last_seen timestamp,
        report_is_new boolean""",
        key_columns,
        hash_partitioning("report_id"),
        combine=merge_aggs,
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        queries_df = batch_df.groupBy("report_id", "query_text").agg(
            *build_time_range_aggs("received_at", "received_at")
        )
        flagged_df = skew_safe_join(
            queries_df, known_reports_df, "report_id", "left"
        ).fillna(True)
        metrics_df = (
            explode_metrics(with_facts(flagged_df, "metrics"))
            .groupBy(*key_columns)
            .agg(*merge_aggs)
        )
        findings_table.add(
            metrics_df.join(known_metrics_df, key_columns, "left_anti"), tag
        )

    queries_df = filter_labelled_jobs(job_events).select(
        "report_id", "query_text", "received_at"
    )
    return RunningJob(
        for_each_batch(queries_df, process_batch, output_dir, every),
        findings_table.read,
    )
