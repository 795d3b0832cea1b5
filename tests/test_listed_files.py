"""Tests for listing files on executors and reading their lines in batch and streaming mode."""

import json
import os
import random
import subprocess
import sys
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from metriclode.plans import streams
from metriclode.sources import listing
from metriclode.sources.listed_lines import read_files, read_lines, write_manifest
from metriclode.sources.prediction_files import (
    ShardStreamSource,
    read_predictions_jsonl,
)
from metriclode.streaming.predictions import stream_prediction_shards


def write_file_atomically(root, name: str, content: bytes | None = None) -> None:
    (root / name).parent.mkdir(parents=True, exist_ok=True)
    temp_path = root / "draft"
    temp_path.write_bytes(
        json.dumps({"request_key": name}).encode() if content is None else content
    )
    temp_path.replace(root / name)


def keys(lines_df) -> Counter:
    return Counter(row.request_key for row in lines_df.select("request_key").collect())


def test_reads_thousands_of_shards_exactly_once_on_executors(
    spark, tmp_path, monkeypatch
):
    folders = (f"{'_.b'[i % 3]}{i % 40}/{i % 700}" for i in range(3_000))
    names = [
        f"{folder}/{'_.p'[i % 7 % 3]}predictions{i}.jsonl"
        for i, folder in enumerate(folders)
    ]
    for name in names:
        write_file_atomically(tmp_path, name)
    original_conf = spark.conf.getAll
    # Executors import their own copy of the module, so this only blocks file access on the driver.
    monkeypatch.setattr(listing, "open_location", None)
    lines_df = read_predictions_jsonl(spark, str(tmp_path))
    assert keys(lines_df.filter("request_key = file_path")) == Counter(names)
    assert lines_df.select(F.spark_partition_id()).distinct().count() > 1
    assert spark.conf.getAll == original_conf


def test_listing_is_complete_with_one_folder_per_task(spark, tmp_path):
    sizes = {
        "/".join(["d"] * depth + [f"{i}", "f"]): i
        for depth in range(4)
        for i in range(3)
    }
    for name, size in sizes.items():
        write_file_atomically(tmp_path, name, b"x" * size)
    (tmp_path / "empty").mkdir()
    assert (
        dict(listing.list_files(spark, str(tmp_path), folders_per_task=1).collect())
        == sizes
    )
    assert read_predictions_jsonl(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileNotFoundError):
        listing.list_files(spark, str(tmp_path / "missing"))


def test_splits_large_file_on_line_boundaries(spark, tmp_path):
    rng, step = random.Random(1), 25_000
    lines = ["x" * (step - 4), "y" * (step - 2), "", "", "z" * 4 * step, "\r \0"]
    lines += [f"{i}" + "é😀" * rng.randrange(100) for i in range(1_000)]
    write_file_atomically(
        tmp_path / "in", "big", b"\xef\xbb\xbf" + "\n".join(lines).encode() + b"\n\xff"
    )
    input_dir = str(tmp_path / "in")
    manifest_path = str(tmp_path / "manifest")
    files_df = listing.list_files(spark, input_dir)
    write_manifest(files_df, manifest_path, task_bytes=4 * step)
    for lines_df in (
        read_lines(spark, input_dir, manifest_path),
        read_files(files_df, input_dir, 4 * step),
    ):
        rows = lines_df.select("raw_line", F.spark_partition_id()).collect()
        assert Counter(line for line, _ in rows) == Counter([*lines, "�"])
        assert len({partition_id for _, partition_id in rows}) > 3


def test_saved_manifest_ignores_late_arriving_files(spark, tmp_path):
    landing_dir = tmp_path / "in"
    manifest_path = str(tmp_path / "manifest")
    for name in ("_a/predictions.jsonl", "b/predictions.jsonl"):
        write_file_atomically(landing_dir, name)
        snapshot_df = read_predictions_jsonl(spark, str(landing_dir), manifest_path)
        assert keys(snapshot_df) == {"_a/predictions.jsonl": 1}
    assert keys(read_predictions_jsonl(spark, str(landing_dir))).total() == 2


def test_journaled_shards_are_read_exactly_once_after_restart(spark, tmp_path):
    landing_dir = tmp_path / "in"
    job_dir = tmp_path / "job"
    names = [f"_{i}/predictions.jsonl" for i in range(5)]
    for name in names:
        write_file_atomically(landing_dir, name)
    write_file_atomically(landing_dir, "late/predictions.jsonl", b"")
    batches = ShardStreamSource(
        spark, str(landing_dir), str(job_dir / "journal")
    ).admit_waves(2)
    assert next(batches) == 2
    batches.close()
    write_file_atomically(
        job_dir / "journal", "1/part-0.parquet", b"left by a writer that was stopped"
    )

    assert keys(
        stream_prediction_shards(
            spark, str(landing_dir), str(job_dir), files_per_batch=2
        )
    ) == Counter(names)
    assert len([*(job_dir / "checkpoint" / "commits").glob("[0-9]")]) == 3
    write_file_atomically(landing_dir, "late/predictions.jsonl")
    assert (
        keys(stream_prediction_shards(spark, str(landing_dir), str(job_dir))).total()
        == 6
    )


def test_stream_runs_when_package_is_only_on_driver_path(tmp_path):
    write_file_atomically(tmp_path / "in", "predictions.jsonl")
    script = f"""
import sys
sys.path.append({str(Path(listing.__file__).parents[2])!r})
from metriclode import build_session
from metriclode.plans.streams import stream_prediction_files
assert stream_prediction_files(build_session("local[1]"), "in", "job").count() == 1
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=environment, check=True
    )


def test_running_stream_ingests_hidden_shards_without_restart(spark, tmp_path):
    landing_dir = tmp_path / "in"
    job_dir = tmp_path / "job"
    landing_dir.mkdir()
    source_config = streams.Feed(every="100 milliseconds")
    run_ids = set()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streams.stream_prediction_files,
            spark,
            str(landing_dir),
            str(job_dir),
            source_config,
        )
        try:
            for shard_index in range(2):
                write_file_atomically(landing_dir, f".{shard_index}/predictions.jsonl")
                deadline = time.monotonic() + 120
                while (
                    len([*job_dir.glob("answers/verdict=*/*.parquet")]) <= shard_index
                ):
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.1)
                [query] = spark.streams.active
                query.processAllAvailable()
                run_ids.add(query.runId)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert len(run_ids) == 1 and [
        row.line_count for row in future.result().collect()
    ] == [1, 1]
