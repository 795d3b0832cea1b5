"""Test that sketch estimates are within their error bounds of the exact values."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from metriclode.operators import sketches
from metriclode.plans import extraction_sql, usage
from tests.plain_sql import parse_statement
from tests.support import group_rows, collect_rows


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(1, 0.05 * exact)


def test_approx_report_viewers(spark, data):
    exact = {
        row["report_id"]: row["viewers"]
        for row in data.sql(extraction_sql.REPORT_DIRECTORY)
    }
    estimates = dict(usage.approx_report_viewers(spark, data.dir).collect())
    assert estimates.keys() == exact.keys()
    assert all(
        is_close(estimates[report], viewers) for report, viewers in exact.items()
    )


def test_high_cardinality_estimates_ignore_duplicates_and_partitioning(spark):
    views_df = spark.range(120_000).selectExpr(
        "CAST(id % 3 AS STRING) report_id", "CAST(id AS STRING) viewer"
    )
    edge_cases_df = spark.createDataFrame(
        [("nobody", None), ("blank", "")], views_df.schema.toNullable()
    )
    baseline = dict(
        sketches.approx_report_viewers(
            views_df.union(edge_cases_df).coalesce(1)
        ).collect()
    )
    with_duplicates = dict(
        sketches.approx_report_viewers(
            views_df.union(edge_cases_df).union(views_df).repartition(5)
        ).collect()
    )
    assert baseline == with_duplicates
    assert (baseline.pop("nobody"), baseline.pop("blank")) == (0, 1)
    assert all(is_close(estimate, 40_000) for estimate in baseline.values())


def test_approx_rolling_audience(spark, data):
    audiences = defaultdict(set)
    for row in data.sql(
        f"""FROM ({extraction_sql.VIEWS}) JOIN saved_dashboards ON report_id = dashboard_id
        WHERE viewer IS NOT NULL AND business_domain IS NOT NULL"""
    ):
        audiences[row["business_domain"], row["event_time"].date()].add(
            row["viewer"].lower()
        )
    estimates = collect_rows(usage.approx_rolling_audience(spark, data.dir))
    assert sorted(
        (row["business_domain"], row["view_date"]) for row in estimates
    ) == sorted(audiences)
    for row in estimates:
        daily_viewers = [
            audiences[row["business_domain"], row["view_date"] - timedelta(n)]
            for n in range(28)
        ]
        assert is_close(row["day_viewers"], len(daily_viewers[0]))
        assert is_close(row["rolling_viewers"], len(set().union(*daily_viewers)))


def test_approx_runtime_percentiles(spark, data):
    jobs = data.sql(
        f"""SELECT report_id, (epoch_us(end_time) - epoch_us(start_time)) // 1000 AS ms
        FROM ({extraction_sql.JOB_HISTORY})
        WHERE report_id IS NOT NULL AND end_time >= start_time"""
    )
    by_report = group_rows(jobs, "report_id")
    estimates = collect_rows(usage.approx_runtime_percentiles(spark, data.dir))
    assert len(estimates) == len(by_report)
    for row in estimates:
        runtimes = sorted(job["ms"] for job in by_report[row["report_id"]])
        count = len(runtimes)
        assert (row["job_count"], row["max_ms"]) == (count, runtimes[-1])
        for percentile in (50, 95, 99):
            min_rank = (percentile - 1) * count // 100
            max_rank = math.ceil((percentile + 1) * count / 100)
            assert row[f"p{percentile}_ms"] in runtimes[max(min_rank - 1, 0) : max_rank]


def assert_frequent_items(estimates, exact, min_share):
    total = exact.total()
    assert {value for value, count in exact.items() if count >= min_share * total} <= {
        r[0] for r in estimates
    }
    for value, estimate, total_rows in estimates:
        assert total_rows == total
        assert exact[value] >= 0.9 * min_share * total
        assert 0 <= exact[value] - estimate <= 0.1 * min_share * total


def test_approx_heavy_query_shapes(spark, data):
    statements = (
        parse_statement(job["query_text"]) for job in data.sql(extraction_sql.FLAT_JOBS)
    )
    exact = Counter(sql.shape for sql in statements if sql.well_formed)
    assert_frequent_items(
        usage.approx_heavy_query_shapes(spark, data.dir).collect(), exact, 0.002
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value = F.when(F.col("id") % 4 == 0, F.col("id") % 40).otherwise(-F.col("id"))
    df = spark.range(60_000).select(value.cast("string").alias("value"))
    exact = Counter(row["value"] for row in collect_rows(df))
    assert_frequent_items(
        sketches.find_frequent_values(df, "value", 0.02).collect(), exact, 0.02
    )
