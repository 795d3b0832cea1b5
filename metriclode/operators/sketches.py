"""Approximate aggregates from mergeable, bounded-size sketches, for when exact ones are costly."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metriclode.functions.audit import (
    MILLISECOND,
    elapsed_micros,
    normalize_user,
    utc_date,
    to_whole_units,
)
from metriclode.functions.sql_text import query_shape
from metriclode.operators.jobs import get_report_jobs
from metriclode.operators.skew import repartition_small_scan, skew_safe_join
from metriclode.operators.standardization import get_dashboard_domains
from metriclode.operators.statements import filter_well_formed
from metriclode.sources.workspace import materialize

# 2 ** 14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_PERCENTILE_ACCURACY = 2_000


def _viewer_sketch() -> Column:
    # Hash addresses first because the sketch ignores empty strings, which count as a viewer too.
    viewer_hash = F.when(
        F.col("viewer").isNotNull(), F.xxhash64(normalize_user("viewer"))
    )
    return F.hll_sketch_agg(viewer_hash, _HLL_LG_CONFIG_K).alias("sketch")


def _estimate_cardinality(sketch_col: str) -> Column:
    # The self-union discards sketch state that depends on input order.
    return F.hll_sketch_estimate(F.hll_union(sketch_col, sketch_col))


def approx_report_viewers(views: DataFrame) -> DataFrame:
    """Estimate the number of distinct viewers of each report."""
    sketches = (
        views.dropna(subset="report_id").groupBy("report_id").agg(_viewer_sketch())
    )
    return sketches.select(
        "report_id", _estimate_cardinality("sketch").alias("viewers_estimate")
    )


def build_daily_audience_sketches(views: DataFrame, dashboards: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of viewers for each domain and UTC day."""
    visits = views.dropna(subset="viewer").select(
        F.col("report_id").alias("dashboard_id"),
        utc_date("event_time").alias("view_date"),
        "viewer",
    )
    domain_visits = skew_safe_join(
        visits, get_dashboard_domains(dashboards), "dashboard_id"
    )
    return domain_visits.groupBy("business_domain", "view_date").agg(_viewer_sketch())


def estimate_rolling_audience(daily_sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimate distinct viewers for each day and for the ``days``-day window ending on it."""
    # Window partitions stay small: one row per calendar day.
    window = Window.partitionBy("business_domain").orderBy(F.unix_date("view_date"))
    rolling_sketch = F.hll_union_agg("sketch").over(window.rangeBetween(1 - days, 0))
    return daily_sketches.withColumn("recent", rolling_sketch).select(
        "business_domain",
        "view_date",
        _estimate_cardinality("sketch").alias("day_viewers"),
        _estimate_cardinality("recent").alias("rolling_viewers"),
    )


def approx_runtime_percentiles(deliveries: DataFrame) -> DataFrame:
    """Return each report's approximate p50, p95 and p99 and maximum runtime in milliseconds."""
    elapsed = elapsed_micros("start_time", "end_time")
    runtime_ms = to_whole_units(elapsed, MILLISECOND)
    percentiles = (50, 95, 99)
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        get_report_jobs(deliveries, "start_time", "end_time")
        .where(elapsed >= 0)
        .groupBy("report_id")
        .agg(
            F.count("*").alias("job_count"),
            F.percentile_approx(runtime_ms, quantiles, _PERCENTILE_ACCURACY).alias(
                "found"
            ),
            F.max(runtime_ms).alias("max_ms"),
        )
        .select(
            "report_id",
            "job_count",
            *(F.col("found")[i].alias(f"p{p}_ms") for i, p in enumerate(percentiles)),
            "max_ms",
        )
    )


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find, in one pass, the non-null strings that make up at least ``min_share`` of a column.

    Each task keeps a bounded set of counters (Misra and Gries, 1982) and shuffles only those.
    ``rows_estimate`` never overcounts, and undercounts by less than a tenth of ``min_share`` of
    ``total_rows``; values within that margin below the threshold may also be returned.
    """
    error_margin = min_share / 10
    capacity = math.ceil(1 / error_margin)

    def summarize_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters, row_count = pd.Series(dtype="int64"), 0
        for batch in batches:
            row_count += batch[column].count()
            counters = counters.add(batch[column].value_counts(), fill_value=0).astype(
                "int64"
            )
            if len(counters) > capacity:
                counters -= counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > 0]
        # A sentinel row with a null value holds the partition's count of non-null rows.
        yield pd.DataFrame(
            {column: [None, *counters.index], "rows": [row_count, *counters]}
        )

    summaries = df.select(column).mapInPandas(
        summarize_partition, f"`{column}` string, rows bigint"
    )
    counts = materialize(
        summaries.groupBy(column).agg(F.sum("rows").alias("rows_estimate"))
    )
    total = counts.where(F.col(column).isNull()).agg(F.sum("rows_estimate")).scalar()
    return (
        counts.dropna(subset=column)
        .withColumn("total_rows", total)
        .where(
            F.col("rows_estimate") >= (min_share - error_margin) * F.col("total_rows")
        )
    )


def approx_heavy_query_shapes(jobs: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the query shapes that make up at least ``min_share`` of all well-formed log rows."""
    queries = filter_well_formed(repartition_small_scan(jobs.select("query_text")))
    shapes = queries.select(query_shape(F.col("query_text")).alias("query_shape"))
    return find_frequent_values(shapes, "query_shape", min_share)
