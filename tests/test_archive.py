"""Test archiving the audit logs as date-partitioned tables."""

import re
from collections import Counter
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from metriclode.plans import archive, extraction_sql, steps_sql
from metriclode.plans.inputs import load_sample
from metriclode.settings import DEFAULTS
from tests.awkward_data import job, view
from tests.support import assert_same_rows, configured, get_executed_plan, utc

TIMES = ["2024-02-28 23:59", "2024-02-29 00:00", "2024-08-01 11:59", "2024-08-01 12:00"]


@pytest.fixture(scope="module")
def logs(tiny, tmp_path_factory):
    timestamps = [*map(utc, TIMES)]
    views = [
        view(n, "ab"[n // 4], f"{'abc'[n % 3]}@example.com", timestamps[n % 4])
        for n in range(6)
    ]
    jobs = [job(n // 2, "aab"[n % 3], received_at=timestamps[n % 4]) for n in range(11)]
    folder = tmp_path_factory.mktemp("logs")
    return tiny.copy_with(folder, view_log=views + views[:2], job_log=jobs + jobs[:4])


def expected_daily_counts(logs):
    views = logs.rows("view_log")
    jobs = logs.rows("job_log")
    eligible_jobs = [
        row for row in logs.sql(steps_sql.ELIGIBLE_JOBS) if row["report_id"] == "a"
    ]
    for log_name, time_column, rows, used_rows in (
        ("view_log", "event_time", views, logs.sql(steps_sql.POPULAR_VIEWS)),
        ("job_log", "received_at", jobs, eligible_jobs),
    ):
        for day, count in Counter(row[time_column].date() for row in rows).items():
            yield {
                "log_name": log_name,
                "log_date": day,
                "log_rows": count,
                "in_window": log_name == "view_log" or day >= date(2024, 2, 29),
                "used_rows": sum(row[time_column].date() == day for row in used_rows),
            }


def test_loads_are_idempotent_and_extraction_prunes_old_partitions(
    spark, logs, awkward, tmp_path
):
    def archive_and_verify(**options):
        daily_counts_df = archive.archive_audit_logs(
            spark, logs.dir, str(tmp_path), **options
        )
        assert_same_rows(daily_counts_df, expected_daily_counts(logs))

    archive_and_verify(table_prefix="first_")
    with configured(spark, awkward.config):
        archive_and_verify(table_prefix="kept_", load_starts=[utc("2024-03-01")])
    assert_same_rows(spark.table("kept_job_log").drop("log_date"), logs.rows("job_log"))
    expected_sample = logs.sql(extraction_sql.SAMPLED_JOBS)
    assert len(pq.read_table(tmp_path / "sample")) == len(expected_sample) > 0

    archive_settings = replace(
        DEFAULTS, view_log="kept_view_log", job_date_column="log_date"
    )
    for source in ("kept_job_log", str(tmp_path / "job_log")):
        sample_df = load_sample(
            spark, "unused", replace(archive_settings, job_log=source)
        )
        with configured(spark, {"spark.sql.maxMetadataStringLength": "999"}):
            partition_filters = re.findall(
                r"PartitionFilters: \[(.*?)\]", get_executed_plan(sample_df)
            )
        assert any(
            "log_date" in text and ">= 2024-02-29" in text for text in partition_filters
        )
        assert_same_rows(sample_df, expected_sample)
