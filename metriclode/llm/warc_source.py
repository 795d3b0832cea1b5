"""Spark Python data source for the ``warc`` format.

The reader plans partitions from file sizes alone. Each task parses a record's header, evaluates the
pushed-down predicates, and decompresses the block only if the record matches and a selected column
requires it. Writer tasks write hidden staging files, and only those of committed task attempts are
published, so losing an executor does not duplicate records.
"""

from __future__ import annotations

import io
import operator
import posixpath
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from metriclode.llm import warc_records
from metriclode.llm.warc_records import CorruptArchiveError, Record
from metriclode.sources.arrow_files import open_location

HEADER_COLUMNS = (
    "file string, offset long, record_type string, record_id string, target_uri string, "
    "date timestamp, content_type string, content_length long, payload_digest string, "
    "refers_to string, headers map<string, string>"
)
ALL_COLUMNS = f"{HEADER_COLUMNS}, http_status int, http_headers map<string, string>, payload binary"

_SUFFIXES = (".warc", ".warc.gz")
_SEEK_INDEX_SUFFIX = ".seek"
_BATCH_BYTES, _BATCH_ROWS = 2 << 20, 10_000
_READ_BUFFER_BYTES = 1 << 20
# Opening a file costs about as much as reading this many bytes.
_OPEN_COST_BYTES = 1 << 16

_BLOCK_COLUMN_GETTERS = {
    "http_status": operator.attrgetter("http_status"),
    "http_headers": operator.attrgetter("http_fields"),
    "payload": operator.attrgetter("payload"),
    "payload_bytes": lambda record: len(record.payload),
    "text": operator.attrgetter("text"),
}
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
    api.In: lambda value, values: value in values
    or (None if None in values else False),
}


class WarcSource(api.DataSource):
    """Reads ``.warc`` and ``.warc.gz`` files under a path and appends new ones to a directory.

    The schema selects the columns. In addition to :data:`ALL_COLUMNS`, it may include
    ``payload_bytes`` and the decoded ``text``. Any other string, long or timestamp column maps to
    the header field of the same name, with underscores replaced by hyphens and an optional
    ``WARC-`` prefix. Its value is null if the field is missing or cannot be parsed.

    Read options are ``partitionBytes`` and ``verifyDigests``. Write options are ``compression``
    (``gzip`` or ``none``), ``fileBytes`` and ``seekBytes``, the interval between seek index
    offsets. Rows to write need a ``headers`` map and binary ``http_head`` and ``payload`` columns.
    The payload of a revisit record is used to compute its digest but is not written.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ALL_COLUMNS

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are never overwritten; append them to a folder")
        return WarcWriter(self.options)


class _FileSplit(NamedTuple):
    """A byte range of a file. Tasks advance both ends of a partial range to an indexed offset."""

    path: str
    start: int
    stop: int
    file_bytes: int


class WarcReader(api.DataSourceReader):
    """Plans and executes a single scan of WARC archives."""

    def __init__(self, options: Mapping[str, str], schema: StructType) -> None:
        self._location = options["path"]
        self._schema = schema
        self._partition_bytes = int(options.get("partitionBytes", 128 << 20))
        self._verifies = options.get("verifyDigests", "false").lower() == "true"
        self._predicates: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        """Push down predicates on string and long header columns, and return the rest."""
        pushable_columns = {
            (field.name,)
            for field in self._schema
            if field.name not in _BLOCK_COLUMN_GETTERS
            and field.dataType in (StringType(), LongType())
        }
        self._predicates = [
            f for f in filters if _get_filter_attribute(f) in pushable_columns
        ]
        return [f for f in filters if _get_filter_attribute(f) not in pushable_columns]

    def partitions(self) -> list[api.InputPartition]:
        """Bin-pack small files into partitions and split large files that have a seek index."""
        bins = [[]]
        remaining_bytes = self._partition_bytes
        for split in sorted(
            self._ranges(), key=lambda split: (split.start - split.stop, split)
        ):
            if bins[-1] and split.stop - split.start > remaining_bytes:
                bins.append([])
                remaining_bytes = self._partition_bytes
            bins[-1].append(split)
            remaining_bytes -= split.stop - split.start + _OPEN_COST_BYTES
        return [api.InputPartition(splits) for splits in bins]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        """Yield a partition's matching records in batches of bounded size."""
        filesystem = open_location(self._location)[0]
        schema = to_arrow_schema(self._schema)
        matching_rows = chain.from_iterable(
            self._rows(filesystem, split) for split in partition.value
        )
        for first in matching_rows:
            rows, remaining_bytes = [], _BATCH_BYTES
            for row, size in chain([first], matching_rows):
                rows.append(row)
                if (remaining_bytes := remaining_bytes - size) <= 0 or len(
                    rows
                ) == _BATCH_ROWS:
                    break
            yield pa.record_batch([*zip(*rows)], schema=schema)

    def _ranges(self) -> Iterator[_FileSplit]:
        sizes = _list_file_sizes(self._location)
        for path, size in sizes.items():
            if path.endswith(_SUFFIXES) and size:
                split_bytes = (
                    self._partition_bytes
                    if path + _SEEK_INDEX_SUFFIX in sizes
                    else size
                )
                for start in range(0, size, split_bytes):
                    yield _FileSplit(path, start, min(start + split_bytes, size), size)

    def _rows(
        self, filesystem: fs.FileSystem, split: _FileSplit
    ) -> Iterator[tuple[list, int]]:
        """Yield each matching row with its block size, or 0 if no block column is selected."""
        getters = {
            field.name: _make_column_reader(field, split.path) for field in self._schema
        }
        filters = [(f, getters[_get_filter_attribute(f)[0]]) for f in self._predicates]
        reads_block = not _BLOCK_COLUMN_GETTERS.keys().isdisjoint(getters)
        offset, stop = _align_to_record_boundaries(filesystem, split)
        with io.BufferedReader(
            filesystem.open_input_file(split.path), _READ_BUFFER_BYTES
        ) as file:
            try:
                for record in warc_records.read_records(file, offset, stop):
                    offset = record.offset
                    if all(
                        _evaluate_filter(f, getter(record)) for f, getter in filters
                    ):
                        if self._verifies:
                            record.verify()
                        row = [getter(record) for getter in getters.values()]
                        yield row, len(record.block) if reads_block else 0
            except (CorruptArchiveError, zlib.error) as exc:
                raise CorruptArchiveError(
                    f"{split.path}, from byte {offset} on: {exc}"
                ) from exc


def get_total_archive_bytes(location: str) -> int:
    """Return the total size in bytes of all archives at or under a location."""
    return sum(
        size
        for path, size in _list_file_sizes(location).items()
        if path.endswith(_SUFFIXES)
    )


def _list_file_sizes(location: str) -> dict[str, int]:
    filesystem, path = open_location(location)
    entries = [filesystem.get_file_info(path)]
    if not entries[0].is_file:
        entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
    return {entry.path: entry.size for entry in entries if entry.is_file}


def _align_to_record_boundaries(
    filesystem: fs.FileSystem, split: _FileSplit
) -> tuple[int, int]:
    if split.stop - split.start == split.file_bytes:
        return split.start, split.stop
    with filesystem.open_input_stream(split.path + _SEEK_INDEX_SUFFIX) as index_file:
        offsets = [*map(int, index_file.read().split()), split.file_bytes]
    return (
        offsets[bisect_left(offsets, split.start)],
        offsets[bisect_left(offsets, split.stop)],
    )


def _make_column_reader(column: StructField, path: str) -> Callable[[Record], object]:
    builtin_getters = {
        **_BLOCK_COLUMN_GETTERS,
        "file": lambda record: path,
        "offset": operator.attrgetter("offset"),
        "headers": operator.attrgetter("fields"),
    }
    if column.name in builtin_getters:
        return builtin_getters[column.name]
    name = (
        "type"
        if column.name == "record_type"
        else column.name.lower().replace("_", "-")
    )
    parsers = {
        StringType(): str,
        LongType(): _parse_long,
        TimestampType(): _parse_timestamp,
    }
    prefixed_name = f"warc-{name}"
    parse = parsers[column.dataType]

    def read_header_field(record: Record) -> object:
        text = record.fields.get(prefixed_name, record.fields.get(name))
        try:
            return None if text is None else parse(text)
        except (ValueError, OverflowError):
            return None

    return read_header_field


def _parse_long(text: str) -> int | None:
    return number if -(2**63) <= (number := int(text)) < 2**63 else None


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _get_filter_attribute(predicate: api.Filter) -> tuple[str, ...]:
    return (
        _get_filter_attribute(predicate.child)
        if isinstance(predicate, api.Not)
        else predicate.attribute
    )


def _evaluate_filter(predicate: api.Filter, value: str | int | None) -> bool | None:
    """Evaluate a predicate with SQL three-valued logic, where comparing with null is unknown."""
    match predicate:
        case api.Not(child):
            return (
                None
                if (result := _evaluate_filter(child, value)) is None
                else not result
            )
        case api.IsNull() | api.IsNotNull():
            return (value is None) == isinstance(predicate, api.IsNull)
        case api.EqualNullSafe():
            return value == predicate.value
    is_unknown = value is None or predicate.value is None
    return None if is_unknown else _COMPARISONS[type(predicate)](value, predicate.value)


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    """The final paths of a task's output files, in the order they must be published."""

    paths: list[str]


def _get_staging_path(path: str) -> str:
    directory, name = posixpath.split(path)
    return f"{directory}/.{name}.open"


class WarcWriter(api.DataSourceArrowWriter):
    """Appends WARC archives to a directory in a single write job."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self._location = options["path"]
        self._compresses = {"gzip": True, "none": False}[
            options.get("compression", "gzip")
        ]
        self._file_bytes = int(options.get("fileBytes", 1 << 30))
        self._seek_bytes = int(options.get("seekBytes", 1 << 20))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        """Stream a partition into staged archives, each with its own seek index."""
        filesystem, directory = open_location(self._location)
        filesystem.create_dir(directory)
        paths, records = [], self._records(iterator)
        for first in records:
            path = f"{directory}/part-{uuid.uuid4().hex}{_SUFFIXES[self._compresses]}"
            size, offsets = 0, [0]
            with filesystem.open_output_stream(
                _get_staging_path(path), None, _READ_BUFFER_BYTES
            ) as archive:
                for record in chain([first], records):
                    if size >= offsets[-1] + self._seek_bytes:
                        offsets.append(size)
                    if (size := size + archive.write(record)) >= self._file_bytes:
                        break
            with filesystem.open_output_stream(
                _get_staging_path(path + _SEEK_INDEX_SUFFIX), None
            ) as index_file:
                index_file.write("".join(f"{offset}\n" for offset in offsets).encode())
            paths += [path + _SEEK_INDEX_SUFFIX, path]
        return _WarcCommitMessage(paths)

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        """Move the staging files of each committed task attempt to their final paths."""
        filesystem, _ = open_location(self._location)
        for message in filter(None, messages):
            for path in message.paths:
                filesystem.move(_get_staging_path(path), path)

    def _records(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for headers, head, body in zip(
                batch["headers"], batch["http_head"], batch["payload"]
            ):
                fields = dict(
                    zip(*(child.to_pylist() for child in headers.values.flatten()))
                )
                block, payload = head.as_py() or b"", body.as_py()
                if payload is not None:
                    fields["WARC-Payload-Digest"] = warc_records.payload_digest(payload)
                    block += b"" if fields.get("WARC-Type") == "revisit" else payload
                record = warc_records.serialize_record(fields, block)
                yield (
                    warc_records.compress_gzip_member(record)
                    if self._compresses
                    else record
                )
