"""Attribute warehouse costs to dashboards.

``job_log`` is the flattened job log. Every function deduplicates it to each job's current row.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metriclode.functions.audit import (
    HOUR,
    MINUTE,
    SECOND,
    normalize_user,
    epoch_period_index,
    total_cost,
    utc_date,
    utc_midnight,
)
from metriclode.functions.columns import with_columns_once, zero_if_null
from metriclode.functions.sql_text import canonical_sql
from metriclode.operators.jobs import filter_recent_jobs, get_report_jobs
from metriclode.operators.skew import with_row_number
from metriclode.operators.statements import filter_well_formed, with_facts
from metriclode.settings import DEFAULTS, Settings
from metriclode.sources.workspace import materialize

BILLING_COLUMNS = ["total_billed_bytes", "total_slot_ms"]


def cost_aggregates(count_alias: str = "job_count") -> list[Column]:
    """Return aggregate expressions for the row count, ``billed_bytes`` and ``slot_ms``."""
    return [
        F.count("*").alias(count_alias),
        total_cost("total_billed_bytes").alias("billed_bytes"),
        total_cost("total_slot_ms").alias("slot_ms"),
    ]


def rank_reports_by_cost(
    job_log: DataFrame, directory: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each report's recent cost, cost per viewer and rank among its owner's reports."""
    jobs = get_report_jobs(job_log, "received_at", *BILLING_COLUMNS)
    costs = (
        filter_recent_jobs(jobs, settings.months, settings.as_of)
        .groupBy("report_id")
        .agg(*cost_aggregates())
    )
    reports = costs.join(directory, "report_id", "left").select(
        "report_id",
        normalize_user("report_owner").alias("report_owner"),
        "job_count",
        "billed_bytes",
        "slot_ms",
        *zero_if_null("viewers"),
        F.try_divide("billed_bytes", "viewers").alias("bytes_per_viewer"),
    )
    order_by = [F.desc("billed_bytes"), "report_id"]
    return with_row_number(reports, ["report_owner"], order_by, "owner_rank")


def domain_monthly_cost(job_log: DataFrame, dashboards: DataFrame) -> DataFrame:
    """Attribute each job to one domain and month, with a subtotal per domain and a grand total.

    Jobs are pre-aggregated per report and month, so hot reports do not skew the join or the rollup.
    """
    month = F.trunc(utc_date("first_received_at"), "month").alias("month_start")
    monthly = (
        get_report_jobs(job_log, *BILLING_COLUMNS)
        .groupBy("report_id", month)
        .agg(*cost_aggregates())
    )
    domains = dashboards.groupBy(F.col("dashboard_id").alias("report_id")).agg(
        F.min("business_domain").alias("business_domain")
    )
    level = (
        F.when(F.grouping("business_domain") == 1, "total")
        .when(F.grouping("month_start") == 1, "domain")
        .otherwise("month")
    )
    rolled_up = (
        monthly.join(domains, "report_id", "left")
        .fillna({"business_domain": "unassigned"})
        .rollup("business_domain", "month_start")
        .agg(
            level.alias("level"),
            F.count_distinct("report_id").alias("report_count"),
            *(
                F.sum(name).alias(name)
                for name in ("job_count", "billed_bytes", "slot_ms")
            ),
        )
    )
    # A rollup of empty input has no grand total row, so always add a placeholder.
    empty_total = job_log.sparkSession.range(0, 1, 1, 1).select(
        F.lit("total").alias("level")
    )
    measures = ["job_count", "report_count", "billed_bytes", "slot_ms"]
    return (
        rolled_up.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("level", "business_domain", "month_start")
        .agg(*(total_cost(name).alias(name) for name in measures))
    )


def find_unviewed_running_reports(
    job_log: DataFrame, views: DataFrame, since: date
) -> DataFrame:
    """Find the reports that have run jobs but have had no views since the given date."""
    cutoff = utc_midnight(since)
    running_reports = (
        get_report_jobs(job_log, "start_time", "total_billed_bytes")
        .filter(F.col("start_time") >= cutoff)
        .groupBy("report_id")
        .agg(
            F.count("*").alias("job_count"),
            total_cost("total_billed_bytes").alias("billed_bytes"),
            F.max("start_time").alias("last_job_at"),
        )
    )
    last_views = (
        views.filter(F.col("event_name") == "VIEW")
        .groupBy("report_id")
        .agg(F.max("event_time").alias("last_view_at"))
    )
    last_view = F.col("last_view_at")
    return running_reports.join(last_views, "report_id", "left").filter(
        last_view.isNull() | (last_view < cutoff)
    )


def compute_repeated_query_cost(job_log: DataFrame) -> DataFrame:
    """Compute each report's cost for queries that had already run that day on any report.

    Repeats are all jobs minus each query's first run of the day. The first run is found with an
    aggregation, so the runs of a hot query are never shuffled to a single task.
    """
    billed_bytes = F.col("total_billed_bytes")
    jobs = get_report_jobs(job_log, "start_time", "total_billed_bytes", "query_text")
    billed_jobs = filter_well_formed(
        jobs.filter(F.col("start_time").isNotNull() & (billed_bytes > 0))
    )
    query_hash = F.unhex(F.sha2(canonical_sql(F.col("query_text")), 256)).alias(
        "statement"
    )
    runs = materialize(
        billed_jobs.select(
            query_hash, "start_time", "job_id", "report_id", billed_bytes
        )
    )
    first_runs = (
        runs.groupBy("statement", utc_date("start_time"))
        .agg(
            F.min(F.struct("start_time", "job_id", "report_id", billed_bytes)).alias(
                "run"
            )
        )
        .select("run.*")
        .groupBy("report_id")
        .agg(
            F.count("*").alias("first_count"), F.sum(billed_bytes).alias("first_bytes")
        )
    )
    totals = runs.groupBy("report_id").agg(
        F.count("*").alias("job_count"), F.sum(billed_bytes).alias("billed_bytes")
    )
    return (
        totals.join(first_runs, "report_id", "left")
        .fillna(0)
        .select(
            *totals.columns,
            (F.col("job_count") - F.col("first_count")).alias("repeat_count"),
            (F.col("billed_bytes") - F.col("first_bytes")).alias("repeat_bytes"),
        )
    )


def compute_metric_cost(job_log: DataFrame) -> DataFrame:
    """Compute the cost per calculation, splitting a job's bytes evenly across its calculations."""
    query_costs = (
        get_report_jobs(job_log, "query_text", *BILLING_COLUMNS)
        .groupBy("report_id", "query_text")
        .agg(*cost_aggregates())
    )
    sql_cores = F.array_distinct("metric_items.metric_sql_core")
    cost_shares = with_columns_once(
        with_facts(query_costs, "metric_items"), cores=sql_cores
    ).withColumn(
        "share",
        F.try_divide(F.col("billed_bytes").cast("decimal(26, 0)"), F.size("cores")),
    )
    return (
        cost_shares.withColumn("metric_sql_core", F.explode("cores"))
        .groupBy("metric_sql_core")
        .agg(
            F.count_distinct("report_id").alias("report_count"),
            F.sum("job_count").alias("job_count"),
            F.sum("share").cast("double").alias("billed_bytes"),
        )
    )


def compute_reservation_peak_load(job_log: DataFrame) -> DataFrame:
    """Compute the job count, busy time and peak concurrency per reservation and UTC hour.

    Jobs are split at hour boundaries into start (+1) and stop (-1) events, which are summed per
    timestamp. The running sum is computed within each minute and then across the minutes of an
    hour, so a skewed reservation is still spread over as many tasks as it has busy minutes.
    """
    start = F.unix_micros("start_time")
    end = F.unix_micros("end_time")
    hour = F.col("hour")
    jobs = get_report_jobs(job_log, "reservation", "start_time", "end_time").filter(
        end > start
    )
    hours = F.sequence(
        epoch_period_index(start, HOUR), epoch_period_index(end - 1, HOUR)
    )
    clipped_start = F.greatest(start, hour * HOUR)
    clipped_end = F.least(end, (hour + 1) * HOUR)

    def make_event(instant: Column, delta: int, busy_micros: Column) -> Column:
        return F.struct(
            instant.alias("instant"),
            F.lit(delta).alias("change"),
            busy_micros.alias("busy"),
        )

    events = jobs.withColumn("hour", F.explode(hours)).select(
        "reservation",
        hour,
        F.inline(
            F.array(
                make_event(clipped_start, 1, clipped_end - clipped_start),
                make_event(clipped_end, -1, F.lit(0)),
            )
        ),
    )
    group_keys = ["reservation", "hour"]
    sums = [F.sum(name).alias(name) for name in ("change", "busy", "job_count")]
    per_instant = (
        events.withColumn("job_count", F.greatest("change", F.lit(0)))
        .groupBy(
            *group_keys,
            epoch_period_index(F.col("instant"), MINUTE).alias("minute"),
            "instant",
        )
        .agg(*sums)
    )
    minute_window = Window.partitionBy(*group_keys, "minute").orderBy("instant")
    per_minute = (
        per_instant.withColumn("level", F.sum("change").over(minute_window))
        .groupBy(*group_keys, "minute")
        .agg(*sums, F.max("level").alias("rise"))
    )
    hour_window = Window.partitionBy(*group_keys).orderBy("minute")
    prior_concurrency = F.sum("change").over(hour_window) - F.col("change")
    return (
        per_minute.withColumn("peak", prior_concurrency + F.col("rise"))
        .groupBy(*group_keys)
        .agg(*sums, F.max("peak").alias("peak_jobs"))
        .select(
            "reservation",
            F.timestamp_micros(hour * HOUR).alias("hour_start"),
            "job_count",
            (F.col("busy") / SECOND).alias("busy_seconds"),
            "peak_jobs",
        )
    )
