"""A batch and streaming Python data source that reads lines from text files listed in a manifest.

A *manifest* is a folder of Parquet files, one per task, that list the byte ranges to read. The
driver plans a scan from the manifest's file names alone, and only the tasks open those files. The
full list of input paths therefore never passes through a single process, however large it is.

A stream reads a *journal*: a folder of manifests numbered from 0. A manifest becomes visible once
it has a success marker and is immutable after that, so a stream offset is just a manifest count.
"""

from __future__ import annotations

import codecs
import io
import math
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from metriclode.sources.arrow_files import open_location
from metriclode.sources.files import write_parquet
from metriclode.sources.filesystem import (
    SUCCESS_MARKER,
    Location,
    is_complete,
    join_path,
)
from metriclode.sources.shipping import register_source, ship_library

_LINE_SCHEMA = pa.schema({"file_path": pa.string(), "raw_line": pa.string()})
_RANGE_SCHEMA = "file_path string, start long, stop long"
_BATCH_BYTES = 4 << 20
_READ_BUFFER_BYTES = 1 << 20
# Opening a file costs about as much as reading this many bytes.
_OPEN_COST_BYTES = 1 << 18


def read_files(
    files_df: DataFrame, folder: str, task_bytes: int | None = None
) -> DataFrame:
    """Like :func:`read_lines`, but pass byte ranges to the tasks as rows instead of a manifest.

    For a one-off read, this avoids the processes Spark starts to plan a Python data source.
    """
    ship_library(files_df.sparkSession)
    read_batches = partial(
        _read_line_batches, Location(files_df.sparkSession, folder).uri()
    )
    return _assign_byte_ranges(files_df, task_bytes).mapInArrow(
        read_batches, from_arrow_schema(_LINE_SCHEMA)
    )


def write_manifest(
    files_df: DataFrame, path: str, task_bytes: int | None = None
) -> None:
    """Write a manifest that balances files (``file_path``, ``file_bytes``) across tasks.

    Large files are split into ranges of a quarter of the task size and read in parallel.

    Args:
        task_bytes: Target bytes per task. Defaults to a size that uses all cores, capped at
            ``spark.sql.files.maxPartitionBytes``.
    """
    write_parquet(_assign_byte_ranges(files_df, task_bytes), path)


def _assign_byte_ranges(files_df: DataFrame, task_bytes: int | None) -> DataFrame:
    spark = files_df.sparkSession
    file_size = F.col("file_bytes")
    total_bytes = (
        files_df.agg(F.sum(file_size + _OPEN_COST_BYTES)).first()[0] or _OPEN_COST_BYTES
    )
    if task_bytes is None:
        max_partition_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        bytes_per_core = math.ceil(total_bytes / spark.sparkContext.defaultParallelism)
        task_bytes = min(max(bytes_per_core, _OPEN_COST_BYTES), max_partition_bytes)
    range_bytes = math.ceil(task_bytes / 4)
    start_offsets = F.explode(
        F.sequence(F.lit(0), file_size - 1, F.lit(range_bytes))
    ).alias("start")
    ranges_df = files_df.where(file_size > 0).select("file_path", start_offsets)
    partitioned_df = ranges_df.repartition(
        math.ceil(total_bytes / task_bytes), "file_path", "start"
    )
    return partitioned_df.withColumn("stop", F.col("start") + range_bytes)


def read_lines(spark: SparkSession, folder: str, manifest: str) -> DataFrame:
    """Return ``file_path`` and ``raw_line`` for each line of the manifest's files under ``folder``.

    Lines are split on line feeds only. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    register_source(spark, ListedLines)
    root_uri, manifest_uri = (
        Location(spark, path).uri() for path in (folder, manifest)
    )
    return spark.read.load(
        format=ListedLines.name(), root=root_uri, manifest=manifest_uri
    )


class ManifestJournal:
    """An append-only log of the files submitted to a stream. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = str(path)
        self._length = 0

    def new_among(self, files_df: DataFrame) -> DataFrame:
        """Return the files not yet in any manifest, deferring empty ones until they have data."""
        non_empty_df = files_df.where(F.col("file_bytes") > 0)
        if not (manifests := [*map(self._manifest, range(self._count()))]):
            return non_empty_df
        seen_df = (
            self._spark.read.schema(_RANGE_SCHEMA)
            .parquet(*manifests)
            .where(F.col("start") == 0)
        )
        return non_empty_df.join(seen_df.hint("merge"), "file_path", "left_anti")

    def append(self, files_df: DataFrame) -> None:
        """Atomically submit files to the stream, overwriting any partially written manifest."""
        write_manifest(files_df, self._manifest(self._count()))

    def stream_lines(self, folder: str) -> DataFrame:
        """Return a streaming version of :func:`read_lines` that reads each manifest once."""
        register_source(self._spark, ListedLines)
        root_uri, journal_uri = (
            Location(self._spark, path).uri() for path in (folder, self._path)
        )
        return self._spark.readStream.load(
            format=ListedLines.name(), root=root_uri, journal=journal_uri
        )

    def _manifest(self, index: int) -> str:
        return join_path(self._path, str(index))

    def _count(self) -> int:
        while is_complete(self._spark, self._manifest(self._length)):
            self._length += 1
        return self._length


class ListedLines(DataSource):
    """Reads files under the ``root`` option from a ``manifest`` (batch) or ``journal`` (stream)."""

    @classmethod
    def name(cls) -> str:
        return "listed_lines"

    def schema(self) -> StructType:
        return from_arrow_schema(_LINE_SCHEMA)

    def reader(self, schema: StructType) -> DataSourceReader:
        return _ManifestReader(self.options)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _JournalStreamReader(self.options)


class _FileRangeReader:
    def __init__(self, options: Mapping[str, str]) -> None:
        self._options = options

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        """Yield the lines in a partition's ranges. Spark passes None if there are no partitions."""
        if partition:
            filesystem, path = open_location(partition.value)
            with filesystem.open_input_file(path) as manifest_file:
                ranges = pq.ParquetFile(manifest_file).read(use_threads=False)
            yield from _read_line_batches(self._options["root"], ranges.to_batches())


class _ManifestReader(_FileRangeReader, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        return _list_manifest_partitions(self._options["manifest"])


class _JournalStreamReader(_FileRangeReader, DataSourceStreamReader):
    _known = 0

    def initialOffset(self) -> dict:
        return {"manifests": 0}

    def latestOffset(self) -> dict:
        filesystem, journal_path = open_location(self._options["journal"])
        while filesystem.get_file_info(
            join_path(journal_path, str(self._known), SUCCESS_MARKER)
        ).is_file:
            self._known += 1
        return {"manifests": self._known}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        indices = range(start["manifests"], end["manifests"])
        manifests = (
            join_path(self._options["journal"], str(index)) for index in indices
        )
        return [*chain.from_iterable(map(_list_manifest_partitions, manifests))]


def _list_manifest_partitions(manifest: str) -> list[InputPartition]:
    filesystem, path = open_location(manifest)
    entries = filesystem.get_file_info(fs.FileSelector(path))
    names = sorted(entry.base_name for entry in entries if entry.extension == "parquet")
    return [InputPartition(join_path(manifest, name)) for name in names]


def _read_line_batches(
    location: str, work: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the lines in the given byte ranges as size-bounded record batches."""
    lines = chain.from_iterable(
        _read_range_lines(location, ranges.to_pydict()) for ranges in work
    )
    for first_row in lines:
        rows, remaining_bytes = [], _BATCH_BYTES
        for row in chain([first_row], lines):
            rows.append(row)
            if (remaining_bytes := remaining_bytes - len(row[0]) - len(row[1])) <= 0:
                break
        yield pa.record_batch([*zip(*rows)], schema=_LINE_SCHEMA)


def _read_range_lines(
    location: str, ranges: Mapping[str, list]
) -> Iterator[tuple[str, str]]:
    filesystem, root = open_location(location)
    for path, start, stop in zip(ranges["file_path"], ranges["start"], ranges["stop"]):
        with io.BufferedReader(
            filesystem.open_input_file(join_path(root, path)), _READ_BUFFER_BYTES
        ) as file:
            for line in _read_lines_starting_in(file, start, stop):
                yield path, line.removesuffix(b"\n").decode(errors="replace")


def _read_lines_starting_in(
    file: io.BufferedReader, start: int, stop: int
) -> Iterator[bytes]:
    """Yield each line whose first byte is in ``[start, stop)``, even if it ends past ``stop``."""
    position = start and file.seek(start - 1) + len(file.readline(stop - start + 1))
    while position < stop and (line := file.readline()):
        yield line if position else line.removeprefix(codecs.BOM_UTF8)
        position += len(line)
