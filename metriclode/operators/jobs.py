"""Flatten, filter and deduplicate warehouse jobs from the nested audit log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metriclode.functions.audit import (
    label_value,
    label_values,
    lookback_cutoff,
    runtime_seconds,
    utc_midnight,
)
from metriclode.functions.columns import is_blank, matching_labels
from metriclode.operators.sieve import split_possible_matches
from metriclode.settings import DEFAULTS, JOB_FIELD_PATHS
from metriclode.sources.keyed_table import KeyedTable, hash_partitioning
from metriclode.sources.sizes import get_broadcast_threshold, estimated_bytes

JOB_COST_COLUMNS = ["total_slot_ms", "total_processed_bytes", "total_billed_bytes"]


def flatten_job_log(
    job_log: DataFrame,
    field_paths: Mapping[str, str] = JOB_FIELD_PATHS,
    label_key: str = DEFAULTS.label_key,
) -> DataFrame:
    """Return one flat row per delivered audit entry. Nested fields unused downstream are pruned."""

    def extract_fields(*names: str) -> list[Column]:
        return [F.col(field_paths[name]).alias(name) for name in names]

    return job_log.select(
        *extract_fields("entry_id", "received_at", "job_id", "username"),
        label_value(F.col(field_paths["labels"]), label_key).alias("report_id"),
        *extract_fields("start_time", "end_time"),
        runtime_seconds(field_paths["start_time"], field_paths["end_time"]).alias(
            "runtime_seconds"
        ),
        *extract_fields(*JOB_COST_COLUMNS, "reservation", "query_text"),
    )


def is_recent(months: int, as_of: date | None) -> Column:
    """Return a pushdown-friendly predicate for jobs received on or after the lookback cutoff."""
    return F.col("received_at") >= utc_midnight(lookback_cutoff(months, as_of))


def filter_recent_jobs(
    jobs: DataFrame, months: int = DEFAULTS.months, as_of: date | None = None
) -> DataFrame:
    """Keep jobs received since ``months`` before ``as_of`` (default today), with no upper bound."""
    return jobs.filter(is_recent(months, as_of))


def filter_labelled_jobs(jobs: DataFrame) -> DataFrame:
    """Keep jobs that have a report label, including an empty one."""
    return jobs.filter(F.col("report_id").isNotNull())


def with_quality_issues(
    job_log: DataFrame,
    field_paths: Mapping[str, str] = JOB_FIELD_PATHS,
    label_key: str = DEFAULTS.label_key,
) -> DataFrame:
    """Add a ``problems`` column listing the data quality checks that each nested log row fails."""
    fields = {name: F.col(path) for name, path in field_paths.items()}
    report_labels = label_values(fields["labels"], label_key)
    checks = {
        "no_job_id": is_blank(fields["job_id"]),
        "no_user": is_blank(fields["username"]),
        "no_sql": is_blank(fields["query_text"]),
        "no_time": fields["start_time"].isNull() | fields["end_time"].isNull(),
        "ends_before_start": fields["end_time"] < fields["start_time"],
        "negative_cost": F.least(*(fields[name] for name in JOB_COST_COLUMNS)) < 0,
        "empty_report_label": F.exists(report_labels, is_blank),
        "repeated_report_label": F.size(report_labels) > 1,
    }
    return job_log.withColumn("problems", matching_labels(checks))


def _delivery_precedence(
    end_time: Column, received_at: Column, entry_id: Column
) -> Column:
    """Return a sort key that ranks a job's deliveries by completion, then by recency."""
    return F.struct(end_time.isNotNull(), received_at, entry_id)


def deduplicate_jobs(
    deliveries: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the highest-precedence delivery per job ID, adding the job's ``first_received_at``.

    Args:
        columns: The columns to keep, all by default. Only these are read and shuffled.
    """
    value_columns = columns or [name for name in deliveries.columns if name != "job_id"]
    precedence = _delivery_precedence(
        F.col("end_time"), F.col("received_at"), F.col("entry_id")
    )
    return (
        deliveries.filter(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(
            F.max_by(F.struct(*value_columns), precedence).alias("best"),
            F.min("received_at").alias("first_received_at"),
        )
        .select("job_id", "best.*", "first_received_at")
    )


def get_report_jobs(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated jobs started by a report, with ``report_id`` and the given columns."""
    return filter_labelled_jobs(deduplicate_jobs(deliveries, ["report_id", *columns]))


def _deduplicate_full_job_rows(deliveries: DataFrame) -> DataFrame:
    """Apply :func:`deduplicate_jobs` without sorting or shuffling the SQL of non-duplicate jobs."""
    if estimated_bytes(deliveries) <= get_broadcast_threshold(deliveries):
        return deduplicate_jobs(deliveries)
    deliveries = deliveries.filter(F.col("job_id").isNotNull())
    duplicate_ids = (
        deliveries.groupBy("job_id").count().filter(F.col("count") > 1).drop("count")
    )
    possible_duplicates, unique_jobs = split_possible_matches(deliveries, duplicate_ids)
    unique_jobs = unique_jobs.withColumn("first_received_at", F.col("received_at"))
    return deduplicate_jobs(possible_duplicates).unionByName(unique_jobs)


def upsert_job_history(deliveries: DataFrame, path: str) -> KeyedTable:
    """Upsert a batch of deliveries into the job table at ``path``, creating it if needed.

    Batches may overlap, repeat or arrive out of order: the table always equals
    :func:`deduplicate_jobs` applied to all deliveries loaded so far.
    """

    def resolve_conflict(existing: Column, incoming: Column) -> Column:
        old_rank, new_rank = (
            _delivery_precedence(job["end_time"], job["received_at"], job["entry_id"])
            for job in (existing, incoming)
        )
        first_received_at = F.least(
            existing["first_received_at"], incoming["first_received_at"]
        )
        return (
            F.when(new_rank > old_rank, incoming)
            .otherwise(existing)
            .withField("first_received_at", first_received_at)
        )

    jobs = _deduplicate_full_job_rows(deliveries)
    history = KeyedTable(
        deliveries.sparkSession,
        path,
        jobs.schema,
        ["job_id"],
        hash_partitioning("job_id"),
    )
    history.merge(jobs, resolve_conflict, near=deliveries.select("job_id"))
    return history
