"""Audience and impact analysis for metrics and tables, and attribution of jobs to view events."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metriclode.functions.audit import (
    MILLISECOND,
    SECOND,
    normalize_user,
    epoch_period_index,
    to_whole_units,
)
from metriclode.functions.columns import value_with_max_weight
from metriclode.operators.jobs import get_report_jobs
from metriclode.operators.metrics import extract_source_tables, explode_metrics
from metriclode.operators.reports import get_report_names, get_report_viewers
from metriclode.operators.skew import skew_safe_join
from metriclode.sources.sizes import materialize_if_large
from metriclode.sources.workspace import materialize

_MAX_HOT_REPORTS = 12


def count_combined_audience(
    report_usage: DataFrame, views: DataFrame, subject_col: str
) -> DataFrame:
    """Compute the exact number of distinct viewers across each subject's reports.

    Joining every subject to its viewers would fan out to subjects times viewers for a hot report.
    So viewers are counted in three disjoint groups, and only the last is enumerated:

    - viewers of any of the subject's hot reports, counted per bitmask of hot reports viewed;
    - other viewers of its largest remaining report, from that report's counts per bitmask;
    - viewers of only its other reports.

    Args:
        report_usage: Distinct pairs of ``subject_col`` and ``report_id``.
    """
    pairs = materialize(report_usage.select(subject_col, "report_id"))
    audience = materialize_if_large(get_report_viewers(views))
    viewer_counts = materialize(
        audience.groupBy("report_id").agg(F.count("*").alias("viewers"))
    )
    hot_bit = _hot_report_bit(pairs, viewer_counts)
    viewer_masks = materialize(
        audience.groupBy("viewer").agg(F.bit_or(hot_bit).alias("used"))
    )
    cold_audience = materialize(
        skew_safe_join(audience.filter(hot_bit == 0), viewer_masks, "viewer")
    )
    subjects = materialize(
        skew_safe_join(pairs, viewer_counts, "report_id")
        .withColumn("quiet_report", F.when(hot_bit == 0, F.col("report_id")))
        .groupBy(subject_col)
        .agg(
            F.bit_or(hot_bit).alias("busy"),
            value_with_max_weight("quiet_report", "viewers").alias("largest"),
        )
    )
    is_uncounted = F.col("used").bitwiseAND(F.col("busy")) == 0

    mask_counts = cold_audience.groupBy(
        F.col("report_id").alias("largest"), "used"
    ).count()
    largest_report_counts = skew_safe_join(subjects, mask_counts, "largest").filter(
        is_uncounted
    )
    other_reports = skew_safe_join(pairs.filter(hot_bit == 0), subjects, subject_col)
    other_reports = other_reports.filter(F.col("report_id") != F.col("largest"))
    remaining_viewers = (
        skew_safe_join(cold_audience, other_reports, "report_id")
        .filter(is_uncounted)
        .select(subject_col, "largest", "viewer")
        .distinct()
        .join(
            cold_audience.withColumnRenamed("report_id", "largest"),
            ["largest", "viewer"],
            "left_anti",
        )
    )
    return (
        subjects.select(
            subject_col, _count_hot_report_audience(viewer_masks).alias("viewers")
        )
        .union(largest_report_counts.select(subject_col, "count"))
        .union(remaining_viewers.select(subject_col, F.lit(1)))
        .groupBy(subject_col)
        .agg(F.sum("viewers").alias("viewers"))
    )


def _hot_report_bit(pairs: DataFrame, viewer_counts: DataFrame) -> Column:
    """Assign a unique bit to each of the top reports by subjects times viewers, and 0 to others."""
    report_stats = pairs.groupBy("report_id").count().join(viewer_counts, "report_id")
    by_fanout = report_stats.orderBy(
        (F.col("count") * F.col("viewers")).desc(), "report_id"
    )
    hot_bit = F.lit(0)
    for i, report in enumerate(by_fanout.take(_MAX_HOT_REPORTS)):
        hot_bit = F.when(F.col("report_id") == report.report_id, 1 << i).otherwise(
            hot_bit
        )
    return hot_bit


def _count_hot_report_audience(viewer_masks: DataFrame) -> Column:
    """Count the viewers of any report in the ``busy`` bitmask, precomputed for all 4,096 masks."""
    masks, counts = (
        column.to_numpy() for column in viewer_masks.groupBy("used").count().toArrow()
    )
    audience_sizes = (np.arange(1 << _MAX_HOT_REPORTS)[:, None] & masks != 0) @ counts
    return F.from_json(F.lit(str(audience_sizes.tolist())), "array<long>")[
        F.col("busy")
    ]


def compute_metric_audience(metrics: DataFrame, views: DataFrame) -> DataFrame:
    """Count the distinct reports, aliases and viewers of each metric expression."""
    core_col = "metric_sql_core"
    usage = materialize(metrics.select(core_col, "report_id", "metric_id"))
    counts = usage.groupBy(core_col).agg(
        F.count_distinct("report_id").alias("report_count"),
        F.count_distinct("metric_id").alias("alias_count"),
    )
    viewers = count_combined_audience(
        usage.select(core_col, "report_id").distinct(), views, core_col
    )
    return counts.join(viewers, core_col, "left").fillna(0)


def compute_source_table_impact(facts: DataFrame, views: DataFrame) -> DataFrame:
    """Count the reports, runs, metric definitions, owners and viewers that depend on each table.

    ``facts`` must include ``sources`` and ``metrics``. It is read twice, so materialize it first.
    """
    table_col = "source_table"
    table_reads = materialize(
        extract_source_tables(facts).select(table_col, "report_id", "log_rows")
    )
    owners = get_report_names(views).select(
        "report_id", normalize_user("report_owner").alias("owner")
    )
    read_stats = (
        skew_safe_join(table_reads, owners, "report_id", "left")
        .groupBy(table_col)
        .agg(
            F.count("*").alias("report_count"),
            F.sum("log_rows").alias("log_rows"),
            F.count_distinct("owner").alias("owner_count"),
        )
    )
    definition_counts = (
        explode_metrics(facts)
        .groupBy(F.get("sources", 0).alias(table_col))
        .agg(F.count_distinct("metric_sql_core").alias("definition_count"))
    )
    return (
        read_stats.join(definition_counts, table_col, "left")
        .join(count_combined_audience(table_reads, views, table_col), table_col, "left")
        .select(
            table_col,
            "report_count",
            "log_rows",
            "definition_count",
            "owner_count",
            "viewers",
        )
        .fillna(0)
    )


def attribute_jobs_to_views(
    deliveries: DataFrame, views: DataFrame, max_delay_seconds: int = 60
) -> DataFrame:
    """Link each job to its report's latest event within the maximum delay before it, if any.

    This as-of join uses a union and a window, so it generates no candidate pairs. Events and jobs
    are grouped into time buckets as long as the delay, and each job takes the last preceding event.
    Events are also copied into the next bucket, so buckets are independent and a hot report can be
    spread over as many tasks as it has buckets.
    """
    max_delay_micros = max_delay_seconds * SECOND
    timestamp = F.col("instant")
    time_bucket = epoch_period_index(timestamp, max(max_delay_micros, SECOND))
    events = (
        views.dropna(subset="report_id")
        .groupBy("report_id", F.unix_micros("event_time").alias("instant"))
        .agg(F.max(F.struct("event_id", "viewer")).alias("event"))
        .withColumn("event", F.col("event").withField("instant", timestamp))
        .withColumn("period", F.explode(F.array(time_bucket, time_bucket + 1)))
    )
    jobs = (
        get_report_jobs(deliveries, "start_time")
        .dropna(subset="start_time")
        .select("job_id", "report_id", F.unix_micros("start_time").alias("instant"))
        .withColumn("period", time_bucket)
    )
    window = (
        Window.partitionBy("report_id", "period")
        .orderBy(timestamp, F.asc_nulls_first("job_id"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_event = F.last("event", ignorenulls=True).over(window)
    return (
        events.unionByName(jobs, allowMissingColumns=True)
        .withColumn(
            "cause",
            F.when(
                timestamp - latest_event["instant"] <= max_delay_micros, latest_event
            ),
        )
        .dropna(subset="job_id")
        .select(
            "job_id",
            "report_id",
            "cause.event_id",
            "cause.viewer",
            to_whole_units(timestamp - F.col("cause.instant"), MILLISECOND).alias(
                "delay_ms"
            ),
        )
    )
