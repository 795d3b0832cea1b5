"""Test that streams converge to the batch result despite out-of-order data, restarts and replays."""

from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from metriclode.plans import extraction_sql, streams
from metriclode.sources import keyed_table
from metriclode.sources.files import write_parquet
from metriclode.sources.workspace import materialize, get_shared_folder
from metriclode.streaming import runner
from metriclode.streaming.views import match_views_to_jobs
from tests.plain_sql import parse_statement
from tests.support import (
    assert_same_rows,
    configured,
    group_rows,
    collect_rows,
    sum_shuffle_metric,
)


@pytest.fixture
def replay(spark, awkward, tmp_path):
    """Return a function that runs a streaming job through a simulated restart.

    It processes half of each log, deletes the checkpoint commits to force a replay, then writes
    the other half and resumes.
    """

    def write_log_part(part: int) -> None:
        for name in ("view_log", "job_log"):
            table = awkward.arrow(name)
            folder = tmp_path / f"{name}.parquet"
            folder.mkdir(exist_ok=True)
            row_indices = list(range(part, len(table), 2))[::-1]
            pq.write_table(table.take(row_indices), folder / f"{part}.parquet")

    def run_with_replay(job):
        job_kwargs = {
            "output_dir": str(tmp_path / "job"),
            "feed": streams.Feed(str(tmp_path)),
        }
        write_log_part(1)
        job(spark, awkward.dir, **job_kwargs)
        for commit_file in (tmp_path / "job" / "checkpoint" / "commits").iterdir():
            commit_file.unlink()
        write_log_part(0)
        with configured(spark, awkward.config):
            return collect_rows(job(spark, awkward.dir, **job_kwargs))

    return run_with_replay


@pytest.fixture(scope="module")
def flat(awkward):
    return awkward.sql(extraction_sql.FLAT_JOBS)


def test_ingest_deduplicates_entries_keeping_earliest_delivery(replay, flat):
    deliveries = group_rows(flat, "entry_id").values()
    expected = [min(rows, key=lambda row: row["received_at"]) for rows in deliveries]
    assert_same_rows(replay(streams.stream_job_ingest), expected)


def test_streaming_sample_matches_batch_sample(replay, awkward):
    assert_same_rows(
        replay(streams.stream_report_sample), awkward.sql(extraction_sql.SAMPLED_JOBS)
    )


def test_daily_cost_counts_each_entry_once(replay, flat):
    entries_by_report_day = defaultdict(set)
    for row in flat:
        if None not in (row["report_id"], row["start_time"], row["end_time"]):
            entry = (
                row["total_billed_bytes"],
                row["total_slot_ms"],
                row["entry_id"],
                row["start_time"],
            )
            entries_by_report_day[row["report_id"], row["start_time"].date()].add(entry)
    expected = [
        {
            "report_id": report,
            "job_date": day,
            "entry_count": len(entries),
            "billed_bytes": sum(max(entry[0] or 0, 0) for entry in entries),
            "slot_ms": sum(max(entry[1] or 0, 0) for entry in entries),
        }
        for (report, day), entries in entries_by_report_day.items()
    ]
    assert_same_rows(replay(streams.stream_daily_report_cost), expected)


def test_detects_metrics_missing_from_catalog(replay, awkward, flat):
    catalog = group_rows(awkward.rows("saved_metrics"), "dashboard_id")
    received_times = defaultdict(list)
    for row in flat:
        report, sql = row["report_id"], parse_statement(row["query_text"])
        if report is not None and sql.well_formed:
            known_cores = {
                parse_statement(metric["metric_sql_core"]).logic
                for metric in catalog[report]
            }
            for sql_core in {sql_core for _, sql_core in sql.metrics} - known_cores:
                received_times[report, sql_core].append(row["received_at"])
    expected = [
        {
            "report_id": report,
            "metric_sql_core": sql_core,
            "first_seen": min(times),
            "last_seen": max(times),
            "report_is_new": not catalog[report],
        }
        for (report, sql_core), times in received_times.items()
    ]
    assert_same_rows(replay(streams.stream_new_metrics), expected)


def test_late_arriving_views_backdate_popular_since(replay, awkward):
    key_columns = ("asset_id", "asset_title", "asset_owner", "report_id")
    views = [
        row for row in awkward.sql(extraction_sql.VIEWS) if row["viewer"] is not None
    ]
    expected = []
    for key, rows in group_rows(
        views, lambda row: tuple(row[name] for name in key_columns)
    ).items():
        first_view_times = sorted(
            min(r["event_time"] for r in viewer_rows)
            for viewer_rows in group_rows(rows, "viewer").values()
        )
        if len(first_view_times) >= 3:
            expected.append(
                dict(
                    zip(key_columns, key),
                    viewers=len(first_view_times),
                    popular_since=first_view_times[2],
                )
            )
    assert_same_rows(replay(streams.stream_popular_reports), expected)


def test_views_match_jobs_regardless_of_arrival_order(replay, awkward, flat):
    jobs_by_report_user = group_rows(
        (
            row
            for row in flat
            if None not in (row["report_id"], row["username"], row["start_time"])
        ),
        lambda row: (row["report_id"], row["username"].lower()),
    )
    matches = {
        (view["event_id"], job["entry_id"], view["report_id"], view["event_time"])
        for view in awkward.sql(extraction_sql.VIEWS)
        for job in jobs_by_report_user[
            view["report_id"], view["viewer"] and view["viewer"].lower()
        ]
        if timedelta(0)
        <= job["start_time"] - view["event_time"]
        <= timedelta(seconds=60)
    }
    expected = [
        dict(zip(("event_id", "entry_id", "report_id", "event_time"), m))
        for m in matches
    ]
    assert_same_rows(replay(streams.stream_view_job_matches), expected)


def test_late_and_duplicate_events_are_stored_without_shuffle_and_match_once(
    spark, tmp_path, monkeypatch
):
    def write_parquet_spy(df, path, *options):
        if "timeline" in Path(path).parts:
            shuffle_totals.append(sum_shuffle_metric(df))
        write_parquet(df, path, *options)

    def append_and_read_stream(log_name, seconds, id_col, user_col, time_col):
        df = spark.createDataFrame(zip(seconds), "at long").selectExpr(
            "'r' report_id",
            f"at {id_col}",
            f"'ann' {user_col}",
            f"timestamp_seconds(at) {time_col}",
        )
        df.write.parquet(str(tmp_path / log_name), mode="append")
        return spark.readStream.schema(df.schema).parquet(str(tmp_path / log_name))

    shuffle_totals = []
    monkeypatch.setattr(keyed_table, "write_parquet", write_parquet_spy)
    view_times = [*range(-1_000, 1_000, 20)]
    job_times = [*range(-1_000, 1_000, 7)]
    for new_views, new_jobs in [
        (view_times[::2] * 2, job_times[::2]),
        (view_times[1::2], job_times * 2),
    ]:
        views_df = append_and_read_stream(
            "views", new_views, "event_id", "viewer", "event_time"
        )
        jobs_df = append_and_read_stream(
            "jobs", new_jobs, "entry_id", "username", "start_time"
        )
        matches_df = match_views_to_jobs(
            views_df, jobs_df, str(tmp_path / "job")
        ).drain()
    expected = [
        (view, job) for view in view_times for job in job_times if 0 <= job - view <= 60
    ]
    assert (
        sorted((row.event_id, row.entry_id) for row in matches_df.collect()) == expected
    )
    assert shuffle_totals == [0, 0]


@pytest.mark.parametrize(
    ("job", "log", "table"),
    [
        (streams.stream_popular_reports, "view_log", "listings"),
        (streams.stream_new_metrics, "job_log", "findings"),
    ],
)
def test_micro_batch_does_not_read_existing_table_files(
    spark, tiny, tmp_path, job, log, table
):
    (landing_dir := tmp_path / f"{log}.parquet").mkdir()
    original_conf = spark.conf.getAll

    def ingest_full_log(name: str):
        pq.write_table(tiny.arrow(log), landing_dir / f"{name}.parquet")
        return job(
            spark, tiny.dir, str(tmp_path / "job"), feed=streams.Feed(str(tmp_path))
        )

    expected = collect_rows(ingest_full_log("first"))
    table_files = {
        path: path.read_bytes()
        for path in (tmp_path / "job" / table).rglob("*.parquet")
    }
    assert len(table_files) == len(
        {path.parent for path in table_files}
    ), "one file per partition"
    # Deliberately corrupt the table files so that any micro-batch that reads one fails.
    for path, content in table_files.items():
        path.write_bytes(bytes(len(content)))
    result_df = ingest_full_log("again")
    for path, content in table_files.items():
        path.write_bytes(content)
    assert expected and table_files and spark.conf.getAll == original_conf
    assert_same_rows(result_df, expected)


def test_micro_batches_clean_up_scratch_tables(spark, tiny, tmp_path):
    def list_scratch_tables():
        return set(Path(get_shared_folder(spark)).glob("*/scratch-*"))

    (log_dir := tmp_path / "view_log").mkdir()
    for part in range(3):
        pq.write_table(
            tiny.arrow("view_log").slice(part, 1), log_dir / f"{part}.parquet"
        )
    initial_tables = list_scratch_tables()
    batch_stats = []

    def process_batch(batch_df, _):
        batch_stats.append(
            (materialize(batch_df).count(), len(list_scratch_tables() - initial_tables))
        )

    views_df = runner.stream_views(spark, str(log_dir), files_per_batch=1)
    runner.for_each_batch(
        views_df, process_batch, str(tmp_path / "job"), None
    ).awaitTermination()
    assert batch_stats == [(1, 1)] * 3 and list_scratch_tables() == initial_tables
