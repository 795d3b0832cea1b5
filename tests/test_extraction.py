"""Test the extraction jobs' options, written outputs and query plans."""

from collections import Counter
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from metriclode import Settings
from metriclode.operators import sampling
from metriclode.operators.jobs import deduplicate_jobs, upsert_job_history
from metriclode.plans import extraction, extraction_sql, steps_sql
from metriclode.plans.inputs import load_sample
from metriclode.settings import DEFAULTS
from metriclode.sources import keyed_table
from metriclode.sources.files import write_parquet
from tests.awkward_data import job, view
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    configured,
    group_rows,
    get_executed_plan,
    collect_rows,
    sum_shuffle_metric,
)


@pytest.fixture(scope="module")
def renamed_report(tiny, tmp_path_factory):
    views = [
        view(10 * t + v, "r", f"{viewer}@example.com", asset_title=title)
        for t, title in enumerate(["Old", "New"])
        for v, viewer in enumerate("abc")
    ]
    jobs = [job(n, "r") for n in range(20)] + [job(20, "r", user="B@example.com")]
    return tiny.copy_with(
        tmp_path_factory.mktemp("renamed"), view_log=views, job_log=jobs
    )


@pytest.mark.parametrize(
    ("options", "rows", "jobs"),
    [
        ({}, 6, 3),
        ({"dedupe_reports": True}, 6, 6),
        ({"sample_size": 99}, 40, 20),
        ({"sample_size": 99, "fold_case": True}, 42, 21),
        ({"min_viewers": 4}, 0, 0),
        ({"months": 1}, 0, 0),
        ({"as_of": date(2025, 1, 16)}, 0, 0),
    ],
)
def test_sample_options(spark, renamed_report, options, rows, jobs):
    sample = collect_rows(
        load_sample(spark, renamed_report.dir, replace(DEFAULTS, **options))
    )
    assert (len(sample), len(group_rows(sample, "job_id"))) == (rows, jobs)


def test_each_sample_order_and_seed_selects_different_jobs(spark, renamed_report):
    def sample_job_ids(order, seed):
        settings = replace(DEFAULTS, sample_order=order, seed=seed, dedupe_reports=True)
        return frozenset(
            group_rows(
                collect_rows(load_sample(spark, renamed_report.dir, settings)), "job_id"
            )
        )

    cases = [
        ("job_hash", 1),
        ("delivery_hash", 1),
        ("random", 1),
        ("random", 1),
        ("random", 2),
    ]
    assert len({sample_job_ids(*case) for case in cases}) == 4


def test_export_is_sorted_by_report_name_and_job_id(spark, tiny, tmp_path):
    extraction.sample_popular_report_jobs(spark, tiny.dir, str(tmp_path))
    exported = pq.read_table(tmp_path / "sample").to_pylist()
    keys = [(row["report_name"] or "", row["job_id"] or "") for row in exported]
    assert keys and keys == sorted(keys)


def test_date_filter_is_pushed_down_and_group_limit_applies_before_shuffle(spark, tiny):
    plan = get_executed_plan(load_sample(spark, tiny.dir, DEFAULTS))
    assert "GreaterThanOrEqual(received_at" in plan
    assert "6, Partial" in plan and "Python" not in plan


def test_flattens_job_log_with_custom_schema(spark, tmp_path):
    spark.sql(
        """SELECT 1L entry_id, now() received_at, named_struct(
        'who', 'a@example.com', 'tags', array(named_struct('key', 'board', 'value', 'r'))) audit"""
    ).write.parquet(str(tmp_path / "job_log.parquet"))
    settings = Settings(
        label_key="board", field_paths={"username": "audit.who", "labels": "audit.tags"}
    )
    (row,) = extraction.flatten_job_log(
        spark, str(tmp_path), settings=settings
    ).collect()
    assert (row.username, row.report_id, row.job_id) == ("a@example.com", "r", None)


def test_validation_writes_every_row_as_clean_or_quarantined(spark, awkward, tmp_path):
    extraction.validate_job_log(spark, awkward.dir, str(tmp_path))
    stored = pq.read_table(tmp_path / "checked_job_log").to_pylist()
    assert Counter(r["entry_id"] for r in stored) == Counter(
        r["entry_id"] for r in awkward.rows("job_log")
    )
    assert {(r["verdict"], bool(r["problems"])) for r in stored} == {
        ("clean", False),
        ("quarantine", True),
    }


def test_job_history_merge_is_idempotent_across_batch_boundaries(
    spark, awkward, tmp_path
):
    for load_starts in (
        [date(2024, 3, 1), date(2024, 7, 16), date(2024, 8, 1)],
        [date(2024, 5, 1)],
    ):
        history_df = extraction.merge_job_history(
            spark, awkward.dir, str(tmp_path), load_starts=load_starts
        )
        assert_same_rows(history_df, awkward.sql(extraction_sql.JOB_HISTORY))


def test_job_history_compares_query_text_only_for_duplicate_jobs(
    spark, tmp_path, monkeypatch
):
    def write_parquet_spy(df, *args):
        shuffle_bytes.append(sum_shuffle_metric(df, "dataSize"))
        write_parquet(df, *args)

    shuffle_bytes = []
    monkeypatch.setattr(keyed_table, "write_parquet", write_parquet_spy)
    monkeypatch.setattr(keyed_table, "_MAX_BROADCAST_HASHES", 0)
    monkeypatch.setattr(keyed_table, "_MAX_PUSHED_RANGES", 0)
    log_df = spark.range(1_000).selectExpr(
        "id entry_id",
        "timestamp_seconds(id) received_at",
        "string(nullif(id % 950, 7)) job_id",
        "IF(id % 3 > 0, timestamp_seconds(id), NULL) end_time",
        "rpad(string(id), 4000) query_text",
    )
    with configured(spark, NO_BROADCAST_CONF):
        for batch_filter in (F.col("entry_id") < 970, F.col("entry_id") >= 970):
            history_df = upsert_job_history(
                log_df.filter(batch_filter), str(tmp_path)
            ).read()
        assert_same_rows(history_df, deduplicate_jobs(log_df))
        # Each query text is shuffled once, to its table partition. Few are reshuffled to be compared.
        assert (
            sum(shuffle_bytes) + sum_shuffle_metric(history_df, "dataSize")
            < 1.3 * 1_000 * 4_000
        )


def test_second_refresh_reports_unchanged_sample_and_writes_nothing(
    spark, tiny, tmp_path
):
    extraction.refresh_job_sample(spark, tiny.dir, str(tmp_path))
    paths_before = set(tmp_path.rglob("*"))
    expected = tiny.sql(
        f"""SELECT DISTINCT report_id, job_id, 'kept' AS change_kind, false AS report_changed
        FROM ({extraction_sql.SAMPLED_JOBS})"""
    )
    assert_same_rows(
        extraction.refresh_job_sample(spark, tiny.dir, str(tmp_path)), expected
    )
    assert set(tmp_path.rglob("*")) == paths_before


def test_random_sample_is_subset_of_candidates(spark, data):
    def count_row_keys(rows):
        return Counter(
            (r["job_id"], r["username"], r["report_name"], r["query_text"])
            for r in rows
        )

    candidates = group_rows(data.sql(steps_sql.SAMPLE_CANDIDATES), "report_id")
    samples = group_rows(
        collect_rows(extraction.sample_jobs_at_random(spark, data.dir)), "report_id"
    )
    assert samples.keys() == candidates.keys()
    for report, rows in samples.items():
        count = len(candidates[report])
        assert sorted(row["sample_no"] for row in rows) == list(
            range(1, min(count, 6) + 1)
        )
        assert {row["candidate_count"] for row in rows} == {count}
        assert count_row_keys(rows) <= count_row_keys(candidates[report])


def test_duplicate_candidates_are_sampled_as_separate_rows(spark):
    candidates_df = spark.range(10 * 3_000).selectExpr(
        "id div 10 AS report_id", "least(id % 10, 5) AS job_id"
    )
    sample = collect_rows(sampling.random_sample_per_report(candidates_df, 2, seed=1))
    duplicate_histogram = Counter(
        sum(r["job_id"] == 5 for r in rows)
        for rows in group_rows(sample, "report_id").values()
    )
    assert [duplicate_histogram[n] / 3_000 for n in range(3)] == pytest.approx(
        [2 / 9, 5 / 9, 2 / 9], abs=0.03
    )
    assert_same_rows(
        sampling.random_sample_per_report(candidates_df.repartition(3), 2, seed=1),
        sample,
    )
