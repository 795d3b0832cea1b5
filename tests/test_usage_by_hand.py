"""Test cost, audience and history jobs on small synthetic inputs with hand-computed results."""

import random
from datetime import date, timedelta

import pytest

from metriclode.operators.usage import count_combined_audience
from metriclode.plans import mining, usage
from tests.awkward_data import NOON, PREFIX, job, view
from tests.support import collect_rows, utc


@pytest.fixture
def run(spark, tiny, tmp_path):
    def run_plan(plan, **tables):
        rows = collect_rows(plan(spark, tiny.copy_with(tmp_path, **tables).dir))
        return sorted((tuple(row.values()) for row in rows), key=str)

    return run_plan


def at(seconds):
    return NOON + timedelta(seconds=seconds)


def test_reservation_peak_load(run):
    def make_job(job_no, start, end, reservation="a", report="r"):
        return job(
            job_no,
            report,
            start_time=at(start),
            end_time=at(end),
            reservation=reservation,
        )

    job_log = [
        make_job(1, 0, 100),
        make_job(2, 100, 3_700.5),
        make_job(3, 99, 101),
        make_job(4, 3_000, 3_600, reservation=None),
        make_job(5, 50, 50),
        make_job(6, 0, 100, report=None),
    ]
    assert run(usage.reservation_peak_load, job_log=job_log + job_log[:1]) == [
        ("a", at(0), 3, 3_602.0, 2),
        ("a", at(3_600), 1, 100.5, 1),
        (None, at(0), 1, 600.0, 1),
    ]


def test_attribute_jobs_to_views(run):
    views = [
        view(1, PREFIX + "r", "Ann"),
        view(2, "r", "Bo"),
        view(3, "r", "Cy", at(90)),
    ]
    start_offsets = {1: -0.001, 2: 0, 3: 60, 4: 60.000001, 5: 90.0019}
    job_log = [
        job(job_no, "r", start_time=at(offset))
        for job_no, offset in start_offsets.items()
    ]
    assert run(usage.attribute_jobs_to_views, job_log=job_log, view_log=views * 2) == [
        ("job-1", "r", None, None, None),
        ("job-2", "r", 2, "Bo", 0),
        ("job-3", "r", 2, "Bo", 60_000),
        ("job-4", "r", None, None, None),
        ("job-5", "r", 3, "Cy", 1),
    ]


def test_repeated_query_cost(run):
    job_log = [
        job(1, "a", "SELECT 1", start_time=at(5), total_billed_bytes=1),
        job(2, "b", "select  1 -- again", start_time=at(0), total_billed_bytes=10),
        job(3, "a", "SELECT 2", start_time=at(9), total_billed_bytes=100),
        job(4, "a", "SELECT 1", start_time=at(12 * 3_600), total_billed_bytes=1_000),
        job(5, "a", "SELECT 1", start_time=at(-9), total_billed_bytes=0),
        job(6, "c", "SELECT (1"),
    ]
    costs = run(usage.repeated_query_cost, job_log=job_log)
    assert costs == [("a", 3, 1_101, 1, 1), ("b", 1, 10, 0, 0)]


def test_domain_monthly_cost(run):
    july, august = date(2024, 7, 1), date(2024, 8, 1)
    job_log = [
        job(1, "a", received_at=utc("2024-07-31 23:59")),
        job(1, "a", received_at=utc("2024-08-01")),
        job(2, "a", received_at=utc("2024-08-01"), total_billed_bytes=-5),
        job(3, "b", total_slot_ms=None),
        job(4, None),
    ]
    dashboards = [
        {"dashboard_id": "a", "business_domain": name} for name in ("hr", "Sales", None)
    ]
    assert run(
        usage.domain_monthly_cost, job_log=job_log, saved_dashboards=dashboards
    ) == [
        ("domain", "Sales", None, 2, 1, 100, 20),
        ("domain", "unassigned", None, 1, 1, 100, 0),
        ("month", "Sales", july, 1, 1, 100, 10),
        ("month", "Sales", august, 1, 1, 0, 10),
        ("month", "unassigned", july, 1, 1, 100, 0),
        ("total", None, None, 3, 2, 200, 20),
    ]


def test_metric_definition_history(run):
    projections = [
        "SUM(a) AS m",
        "SUM(t.a) AS m",
        "SUM(b) AS m, MAX(b) AS m",
        "SUM(a) AS m",
    ]
    job_log = [
        job(n, "r", f"SELECT {expr}", start_time=at(5_000 * n))
        for n, expr in enumerate(projections)
    ]
    assert run(mining.metric_definition_history, job_log=job_log) == [
        ("r", "m", 1, "sum ( a )", at(0), at(10_000), 2),
        ("r", "m", 2, "max ( b )", at(10_000), at(15_000), 1),
        ("r", "m", 3, "sum ( a )", at(15_000), None, 1),
    ]


def test_combined_audience_avoids_join_explosion_for_two_hot_reports(spark):
    """Materializing every subject-viewer pair would produce 20,000 x 133,334 rows."""
    hot_views_df = spark.range(400_000).selectExpr(
        "string(id % 2) report_id", "string(id div 3) viewer"
    )
    small_audiences = {
        str(n): random.Random(n).sample(range(133_300, 133_400), 9)
        for n in range(2, 40)
    }
    views_df = hot_views_df.union(
        spark.createDataFrame(
            [(n, str(v)) for n in small_audiences for v in small_audiences[n]]
        )
    )
    subject_reports_df = spark.range(20_000).selectExpr(
        "id subject",
        "explode(array('0', '1', string(2 + id % 19), string(21 + id % 17))) report_id",
    )

    def expected_count(subject):
        other_viewers = {
            *small_audiences[str(2 + subject % 19)],
            *small_audiences[str(21 + subject % 17)],
        }
        return 133_334 + sum(viewer > 133_333 for viewer in other_viewers)

    actual = dict(
        count_combined_audience(subject_reports_df, views_df, "subject").collect()
    )
    assert actual == {subject: expected_count(subject) for subject in range(20_000)}
