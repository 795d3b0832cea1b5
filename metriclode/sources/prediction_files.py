"""Readers for the JSON Lines shards in a batch inference service's output folder.

A shard is a ``.jsonl`` file whose relative path contains ``predictions``, even if a path component
starts with a dot or an underscore. Spark's built-in file sources skip such paths, so shards are
listed on the executors and read through :mod:`metriclode.sources.listed_lines`.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metriclode.functions.columns import with_columns_once
from metriclode.functions.json_nodes import STRICT_JSON_OPTIONS, compact_single_object
from metriclode.operators.skew import with_row_number
from metriclode.sources.filesystem import is_complete, join_path
from metriclode.sources.listed_lines import (
    ManifestJournal,
    read_files,
    read_lines,
    write_manifest,
)
from metriclode.sources.listing import list_files
from metriclode.sources.workspace import materialize, scratch_scope

# Keep the response as a JSON string: with a struct schema, any type mismatch would lose all of it.
_PREDICTION_SCHEMA = "request_key string, error string, response string"
_TEXT_PATH = "$.candidates[0].content.parts[0].text"


def list_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_path`` and ``file_bytes`` of every prediction shard under ``folder``."""
    path = F.col("file_path")
    return list_files(spark, folder).filter(
        path.contains("predictions") & path.endswith(".jsonl")
    )


def read_predictions_jsonl(
    spark: SparkSession, folder: str, manifest: str | None = None
) -> DataFrame:
    """Return one row per non-blank line of the prediction shards currently under ``folder``.

    A line that is not a single JSON object is kept with ``is_broken`` set and its ``raw_line``
    populated. Malformed lines never affect other lines.

    Args:
        manifest: A folder in which to persist the shard list. Once it is written, later calls read
            only those shards, ignoring new arrivals, and do not list ``folder`` again.
    """
    if manifest is None:
        return _parse_lines(read_files(list_shards(spark, folder), folder))
    if not is_complete(spark, manifest_path := join_path(manifest, "work_lists")):
        with scratch_scope():
            write_manifest(list_shards(spark, folder), manifest_path)
    return _parse_lines(read_lines(spark, folder, manifest_path))


class ShardStreamSource:
    """A streaming source over a landing folder of completed shards, tracked in a journal.

    Keep the journal with the stream's checkpoint. Together they guarantee that each shard is read
    exactly once, regardless of arrival order or where a run is interrupted.
    """

    def __init__(self, spark: SparkSession, folder: str, journal: str) -> None:
        self._spark = spark
        self._folder = folder
        self._journal = ManifestJournal(spark, journal)

    def stream(self) -> DataFrame:
        """Stream the shards in the journal, parsed as in :func:`read_predictions_jsonl`."""
        return _parse_lines(self._journal.stream_lines(self._folder))

    def admit_waves(self, files_per_batch: int | None = None) -> Iterator[int]:
        """List the folder once, add new shards to the journal in batches, and yield batch sizes."""
        with scratch_scope():
            new_shards_df = materialize(
                self._journal.new_among(list_shards(self._spark, self._folder))
            )
            num_shards = new_shards_df.count()
            batch_size = files_per_batch or max(num_shards, 1)
            if needs_split := num_shards > batch_size:
                new_shards_df = materialize(
                    with_row_number(new_shards_df, [], ["file_path"], "number")
                )
            for offset in range(0, num_shards, batch_size):
                in_batch = F.col("number").between(offset + 1, offset + batch_size)
                self._journal.append(
                    new_shards_df.filter(in_batch) if needs_split else new_shards_df
                )
                yield min(batch_size, num_shards - offset)


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    non_blank_df = lines_df.filter(F.col("raw_line").rlike(r"(?U)\S"))
    record = F.from_json(
        compact_single_object(F.col("raw_line"), STRICT_JSON_OPTIONS),
        _PREDICTION_SCHEMA,
        STRICT_JSON_OPTIONS,
    )
    response_text = F.coalesce(
        F.get_json_object("record.response", _TEXT_PATH), F.lit("")
    )
    is_valid = F.col("record").isNotNull()
    return with_columns_once(non_blank_df, record=record).select(
        "file_path",
        (~is_valid).alias("is_broken"),
        "record.request_key",
        "record.error",
        F.when(is_valid, response_text).alias("response_text"),
        F.when(~is_valid, F.col("raw_line")).alias("raw_line"),
    )
