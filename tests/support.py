"""Test datasets for end-to-end jobs and order-insensitive result comparisons."""

from __future__ import annotations

import csv
import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from metriclode.schemas import TABLES

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


class Dataset:
    """A directory of Parquet input tables, readable as Python rows or through DuckDB."""

    def __init__(self, folder: Path, config: Mapping[str, str] | None = None):
        self.folder = Path(folder)
        self.dir = str(folder)
        self.config = config or {}

    def arrow(self, name: str) -> pa.Table:
        return pq.read_table(self.folder / f"{name}.parquet")

    def rows(self, name: str) -> list[dict]:
        return self.arrow(name).to_pylist()

    @cached_property
    def _duck(self):
        connection = duckdb.connect()
        for path in self.folder.glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection

    def sql(self, statement: str) -> list[dict]:
        return self._duck.sql(statement).to_arrow_table().to_pylist()

    def copy_with(self, folder: Path, **overrides: list[dict]) -> Dataset:
        """Copy the library's input tables to `folder`, replacing the rows of any in `overrides`."""
        folder.mkdir(exist_ok=True)
        for name in TABLES:
            table = self.arrow(name)
            if name in overrides:
                table = pa.Table.from_pylist(overrides[name], table.schema)
            pq.write_table(table, folder / f"{name}.parquet")
        return Dataset(folder)


@contextmanager
def configured(spark, settings: Mapping[str, str]):
    original_conf = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def collect_rows(result: DataFrame | Iterable[dict]) -> list[dict]:
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def select_fields(rows: Iterable[dict], *names: str) -> list[dict]:
    return [{name: row[name] for name in names} for row in rows]


def group_rows(rows: Iterable[dict], key: str | Callable[[dict], object]) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key] if isinstance(key, str) else key(row)].append(row)
    return groups


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(
            sorted((name, _normalize_value(item)) for name, item in value.items())
        )
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return float(f"{value:.10g}") if isinstance(value, float) else value


def assert_same_rows(actual, expected) -> None:
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, collect_rows(rows)))
        for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} surplus: {str(sorted(unexpected, key=str)[:3])[:1500]}\n"
            f"{len(missing)} missing: {str(sorted(missing, key=str)[:3])[:1500]}"
        )


def read_csv_folder(folder: Path) -> list[dict]:
    """Read Spark's CSV part files with the standard library CSV reader."""
    rows = []
    for part_file in sorted(folder.glob("*.csv")):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_jsonl_folder(folder: Path) -> list[dict]:
    part_files = sorted(folder.glob("*.json"))
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sum_shuffle_metric(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Execute `df` with AQE disabled and sum `metric` over its shuffle exchanges."""

    def sum_subtree(node) -> int:
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        (replanned_df := df.select("*")).collect()
    return sum_subtree(replanned_df._jdf.queryExecution().executedPlan())
