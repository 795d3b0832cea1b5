"""Version history of metric definitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metriclode.functions.audit import HOUR, epoch_period_index
from metriclode.functions.columns import let
from metriclode.operators.jobs import get_report_jobs
from metriclode.operators.metrics import explode_metrics
from metriclode.operators.statements import with_facts
from metriclode.sources.workspace import materialize

_METRIC_KEY = ["report_id", "metric_id"]
_SQL_CORE_COLUMN = "metric_sql_core"


def build_metric_definition_history(
    deliveries: DataFrame, period_length: int = HOUR
) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of each report metric's definition.

    To avoid sorting all jobs of a heavily used metric in one task, runs of identical expressions
    are found within each period of ``period_length`` microseconds, then merged across periods using
    one summary row per period.
    """
    runs = materialize(
        _find_runs_within_periods(
            _extract_metric_occurrences(deliveries), period_length
        )
    )
    runs_with_offsets = runs.join(
        _compute_version_offsets(runs), [*_METRIC_KEY, "period"]
    )
    version = (F.col("versions_before") + F.col("run_no")).cast("int")
    # Also emit each run under the previous version, whose valid_to is the earliest such start time.
    is_own_version = F.col("version_no") == version
    return (
        runs_with_offsets.withColumn(
            "version_no", F.explode(F.array(version, version - 1))
        )
        .filter(F.col("version_no") > 0)
        .groupBy(*_METRIC_KEY, "version_no")
        .agg(
            F.min(F.when(is_own_version, F.col(_SQL_CORE_COLUMN))).alias(
                _SQL_CORE_COLUMN
            ),
            F.min(F.when(is_own_version, F.col("start_time"))).alias("valid_from"),
            F.min(F.when(~is_own_version, F.col("start_time"))).alias("valid_to"),
            F.sum(F.when(is_own_version, F.col("job_count"))).alias("job_count"),
        )
    )


def _extract_metric_occurrences(deliveries: DataFrame) -> DataFrame:
    """Return one row per job and metric alias, keeping the expression that sorts first."""

    def deduplicate_by_alias(sorted_metrics: Column) -> Column:
        aliases = sorted_metrics["metric_id"]
        return F.filter(
            sorted_metrics,
            lambda m, i: ~m["metric_id"].eqNullSafe(F.get(aliases, i - 1)),
        )

    jobs = get_report_jobs(deliveries, "start_time", "query_text").dropna(
        subset="start_time"
    )
    metrics = let(F.sort_array("metrics"), deduplicate_by_alias)
    return explode_metrics(with_facts(jobs, "metrics").withColumn("metrics", metrics))


def _find_runs_within_periods(occurrences: DataFrame, period_length: int) -> DataFrame:
    window = Window.partitionBy(*_METRIC_KEY, "period").orderBy("start_time", "job_id")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        occurrences.withColumn(
            "period", epoch_period_index(F.unix_micros("start_time"), period_length)
        )
        .withColumn(
            "starts_run",
            ~F.col(_SQL_CORE_COLUMN).eqNullSafe(F.lag(_SQL_CORE_COLUMN).over(window)),
        )
        .withColumn("run_no", F.count_if("starts_run").over(cumulative_window))
        .groupBy(*_METRIC_KEY, "period", "run_no", _SQL_CORE_COLUMN)
        .agg(F.min("start_time").alias("start_time"), F.count("*").alias("job_count"))
    )


def _compute_version_offsets(runs: DataFrame) -> DataFrame:
    """Count the versions that ended before the first run of each period."""
    periods = runs.groupBy(*_METRIC_KEY, "period").agg(
        F.count("*").alias("runs"),
        F.min_by(_SQL_CORE_COLUMN, "run_no").alias("opening"),
        F.max_by(_SQL_CORE_COLUMN, "run_no").alias("closing"),
    )
    window = Window.partitionBy(*_METRIC_KEY).orderBy("period")
    is_continuation = F.col("opening").eqNullSafe(F.lag("closing").over(window))
    cumulative_versions = F.sum(F.col("runs") - F.col("carries_on").cast("int")).over(
        window
    )
    return periods.withColumn("carries_on", is_continuation).select(
        *_METRIC_KEY,
        "period",
        (cumulative_versions - F.col("runs")).alias("versions_before"),
    )
