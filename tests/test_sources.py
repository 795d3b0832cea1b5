"""Test file I/O and persisted tables. The malformed lines and edge-case paths are synthetic."""

import json
import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from metriclode.plans import batches, streams
from metriclode.sources import files, workspace
from metriclode.sources.keyed_table import (
    AggregateTable,
    AppendTable,
    KeyedTable,
    hash_partitioning,
    range_partitioning,
)
from metriclode.sources.prediction_files import read_predictions_jsonl
from metriclode.streaming import predictions
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    configured,
    read_csv_folder,
)


def test_csv_round_trips_arbitrary_text_for_spark_and_other_readers(spark, tmp_path):
    rng, fragments = random.Random(3), [
        *',"\\\n\r \t#\0é😀\ufeff',
        "\r\n",
        "NULL",
        "\\N",
        "x" * 3_000,
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 4))) or None

    rows = [{"a": random_text(), "b": random_text()} for _ in range(3_000)]
    files.write_csv(spark.createDataFrame(rows, "a string, b string"), tmp_path / "out")
    assert_same_rows(
        files.read_csv(spark, tmp_path / "out", "a string, b string"), rows
    )
    null_filled_rows = [
        {name: value or "" for name, value in row.items()} for row in rows
    ]
    assert_same_rows(read_csv_folder(tmp_path / "out"), null_filled_rows)


def test_csv_round_trips_arrays_and_timestamps(spark, tmp_path):
    df = spark.sql(
        "SELECT array('a', NULL, '\"') ids, timestamp_micros(1000001) at, 7L n"
    )
    files.write_csv(df, tmp_path / "out")
    assert_same_rows(
        files.read_csv(spark, tmp_path / "out", df.schema.toNullable()), df
    )


def test_empty_output_does_not_overwrite_existing_output(spark, tmp_path):
    files.write_stage_outputs({"a": spark.range(1), "b": spark.range(1)}, str(tmp_path))
    assert files.write_stage_outputs(
        {"a": spark.range(0), "b": spark.range(2)}, str(tmp_path)
    ) == ["b"]
    assert [len(read_csv_folder(tmp_path / name)) for name in "ab"] == [1, 2]


def make_prediction_line(key, text):
    response = {
        "candidates": [{"content": {"parts": [{"text": text}, 1]}}, "x"],
        "usage": "?",
    }
    return json.dumps({"response": response, "request_key": key})


EXPECTED_BY_LINE = {
    make_prediction_line("k", "{} \u2028"): (False, "k", None, "{} \u2028"),
    '{"response": "none", "request_key": 1, "error": {"code": 8}}': (
        False,
        "1",
        '{"code":8}',
        "",
    ),
    ' {"response": {"candidates": []}}\r': (False, None, None, ""),
    **dict.fromkeys(
        ['{"request_key": "k', "{} {}", "[{}]", "null", "{'a': 1}"],
        (True, None, None, None),
    ),
}


EDGE_CASE_PATHS = [
    "b1/predictions.jsonl",
    "_retry/predictions.jsonl",
    "b1/_predictions.jsonl",
    ".b2/predictions.jsonl",
    "_try=2/.a b+%é/predictions.jsonl/1.jsonl",
    "_try=2/_predictions=1.jsonl",
    "_metadata/predictions.jsonl",
    "run-2024-09-01T10:30:00Z/_predictions.jsonl",
    "_metadata_predictions.jsonl",
]


def write_shard(root, name, lines):
    (root / name).parent.mkdir(parents=True, exist_ok=True)
    (root / name).write_text("\n".join(lines), encoding="utf-8", newline="")


def test_reads_only_prediction_shards_and_keeps_malformed_lines(spark, tmp_path):
    root = tmp_path / "all predictions+%"
    shards = [
        "out/a b+c%20é/predictions-1.jsonl",
        "out/run=2/predictions/deep/1.jsonl",
        *EDGE_CASE_PATHS,
    ]
    ignored_files = [
        "out/errors.jsonl",
        "out/Predictions.jsonl",
        "out/predictions.jsonl.tmp",
        "_a.jsonl",
    ]
    for name in shards + ignored_files:
        write_shard(root, name, [*EXPECTED_BY_LINE, "", " \t"])
    expected = [(shard, *row) for shard in shards for row in EXPECTED_BY_LINE.values()]
    loaded = batches.load_prediction_files(spark, str(root)).collect()
    assert sorted(map(tuple, loaded), key=str) == sorted(expected, key=str)
    malformed = read_predictions_jsonl(spark, str(root)).filter("is_broken").collect()
    assert {row.raw_line for row in malformed} == {
        line for line, row in EXPECTED_BY_LINE.items() if row[0]
    }


def test_stream_classifies_each_new_shard_once(spark, tmp_path):
    error_line = make_prediction_line(
        "k", '{"dashboard_summary": {"dashboard_id": "GENERATION_ERROR"}}'
    )
    for stage in ("identification", "consolidation", "consolidation"):
        write_shard(
            tmp_path / "in",
            f"out/{stage}/predictions.jsonl",
            [*EXPECTED_BY_LINE, error_line],
        )
        answers = predictions.stream_prediction_shards(
            spark, str(tmp_path / "in"), str(tmp_path / "job")
        )
    counts = {
        (r.stage[0], r.status): r.line_count
        for r in predictions.count_lines_by_status(answers).collect()
    }
    rejected = {
        (s, status): n
        for s in "ic"
        for status, n in (("broken_line", 5), ("no_json", 2))
    }
    assert counts == rejected | {
        ("i", "ok"): 1,
        ("i", "generation_error"): 1,
        ("c", "ok"): 2,
    }


def test_stream_reads_each_hidden_shard_once(spark, tmp_path):
    for batch_paths in (EDGE_CASE_PATHS[:1], EDGE_CASE_PATHS[1:3], EDGE_CASE_PATHS[3:]):
        for name in batch_paths:
            write_shard(tmp_path / "in", name, [make_prediction_line("k", "{}")])
        counts_df = streams.stream_prediction_files(
            spark, str(tmp_path / "in"), str(tmp_path / "job")
        )
    line_counts = {row.file_path: row.line_count for row in counts_df.collect()}
    assert line_counts == dict.fromkeys(EDGE_CASE_PATHS, 1)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key int, value int")


def read_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()), key=str)


def test_keyed_table_upserts_deletes_and_compacts(spark, pairs, tmp_path):
    table = KeyedTable(spark, tmp_path, "key int, value int", ["key"], compact_after=3)
    assert read_sorted_rows(table) == []
    table.upsert(pairs((1, 1), (1, 2), (2, 1), (3, 1)))
    table.upsert(pairs((1, 3)), deleted=pairs((2, None)), tag="second")
    table.upsert(pairs((9, 9)), tag="second")
    assert read_sorted_rows(table) == [(1, 3), (3, 1)]
    table.merge(pairs((1, 0), (2, 5), (3, 4)), F.greatest)
    assert table.last_load().count() == 2
    table.upsert(pairs((4, None)), deleted=pairs((3, None)))
    assert read_sorted_rows(table) == [(1, 3), (2, 5), (4, None)]
    assert len(list(tmp_path.glob("*snapshot*"))) == 1


def test_merge_reads_and_compacts_only_affected_partitions(spark, pairs, tmp_path):
    def open_table():
        schema = "key int, value int"
        partitioning = range_partitioning("key", 100)
        return KeyedTable(
            spark, tmp_path, schema, ["key"], partitioning, compact_after=3
        )

    def get_partition_ids(paths):
        return {int(re.search(r"table_part=(\d+)", str(path))[1]) for path in paths}

    open_table().upsert(pairs(*((key, 0) for key in range(0, 1_000, 50))))
    for value in range(1, 5):
        open_table().merge(
            updates_df := pairs((950, value)), F.greatest, near=updates_df
        )
    assert get_partition_ids(tmp_path.glob("*snapshot*/*/*.parquet")) == {9}

    with_late_row_df = open_table().read(near=pairs((950, 0), (50, 0)))
    assert get_partition_ids(with_late_row_df.inputFiles()) == {0, 9}
    assert sorted(map(tuple, with_late_row_df.collect())) == [(50, 0), (950, 4)]
    with_margin_df = open_table().read(near=pairs((110, 0)), margin=45)
    assert (
        {100, 150}
        <= {row.key for row in with_margin_df.collect()}
        < {50, 100, 150, 200, 250}
    )
    assert dict(read_sorted_rows(open_table())) == dict.fromkeys(
        range(0, 1_000, 50), 0
    ) | {950: 4}
    with pytest.raises(ValueError, match="another partitioning"):
        KeyedTable(spark, tmp_path, "key int, value int", ["key"]).read()


def test_sparse_key_lookup_scans_fraction_of_hash_partitioned_table(
    spark, pairs, tmp_path
):
    table = AppendTable(
        spark, tmp_path, "key int, value int", ["key"], hash_partitioning("key", 2)
    )
    table.insert_new(spark.range(2_000_000).selectExpr("int(id) AS key", "1 AS value"))
    lookup_rows = [(key, 1) for key in range(7, 2_000_000, 250_000)]
    with configured(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        result_df = table.read(near=pairs(*lookup_rows))
        assert sorted(map(tuple, result_df.collect())) == lookup_rows
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 200_000


def test_partial_aggregates_are_idempotent_across_replays_and_compaction(
    spark, pairs, tmp_path
):
    options = {
        "combine": [F.sum("value").cast("int").alias("value")],
        "compact_after": 2,
    }
    table = AggregateTable(
        spark,
        tmp_path,
        "key int, value int",
        ["key"],
        hash_partitioning("key"),
        **options,
    )
    assert read_sorted_rows(table) == []
    keys = [*range(40), None]
    for value in (1, 2, 2, 4, 4, 8):
        table.add(pairs(*((key, value) for key in keys)), tag=f"batch{value}")
    assert dict(read_sorted_rows(table)) == dict.fromkeys(keys, 15)
    assert len(list(tmp_path.glob("*snapshot*"))) == 2


def test_uncommitted_load_leaves_table_unchanged(spark, pairs, tmp_path):
    table = KeyedTable(spark, tmp_path, "key int, value int", ["key"])
    table.upsert(pairs((1, 1)))
    table.upsert(pairs((1, 2)))
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    reopened = KeyedTable(spark, tmp_path, "key int, value int", ["key"])
    assert read_sorted_rows(reopened) == [(1, 1)]
    reopened.upsert(pairs((2, 2)))
    assert read_sorted_rows(reopened) == [(1, 1), (2, 2)]


def test_appends_only_new_keys(spark, pairs, tmp_path):
    table = AppendTable(spark, tmp_path, "key int, value int", ["key"])
    table.insert_new(pairs((1, 1), (None, 1)))
    table.insert_new(pairs((1, 2), (None, 2), (2, 2)))
    assert read_sorted_rows(table) == [(1, 1), (2, 2), (None, 1)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert workspace.get_shared_folder(session) == "hdfs:///shared"
