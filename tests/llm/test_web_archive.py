"""Test WARC round trips, third-party archives and predicate pushdown.

All pages and corrupt files are synthetic.
"""

import base64
import gzip
import hashlib
import re
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metriclode.llm import jobs
from metriclode.llm.warc_records import CorruptArchiveError, compress_gzip_member
from metriclode.llm.warc_source import HEADER_COLUMNS, WarcReader, WarcWriter
from metriclode.llm.web_archive import archive_pages, read_pages, read_warc
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    group_rows,
    select_fields,
    get_executed_plan,
    collect_rows,
)

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def record(record_type: str, block: bytes, *headers: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        *headers,
        f"content-length:{len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_edge_case_pages() -> list[dict]:
    rows = [
        *((i, f"http://a.example/{i}", f"<p>{generate_text(i)}") for i in range(40)),
        *((i, f"http://a.example/{i}", "<p>Gone 😀") for i in range(100, 160)),
        (200, None, None),
        (201, "http://a.example/\r\nWARC-Type: revisit\r\n\r\n", ""),
        (202, "", record("response", b"inner").decode()),
        (203, "http://é.example/", "\r\n\r\n\0" + generate_text(1, 300_000)),
        *[(204, "http://a.example/twice", "repeated")] * 3,
        (None, "http://a.example/none", "repeated"),
        (None, "http://a.example/none", "alone"),
        (-(2**63), "http://a.example/low", "extremes"),
        (2**63 - 1, "http://a.example/high", "extremes"),
    ]
    return [dict(zip(PAGE_SCHEMA.names, row)) for row in rows]


def make_pages_df(spark, pages):
    return spark.createDataFrame(pa.Table.from_pylist(pages, PAGE_SCHEMA))


def expected_records(pages: list[dict], min_bytes: int = 0):
    for payload, group in group_rows(
        pages, lambda page: (page["html"] or "").encode()
    ).items():
        ids = [page["page_id"] for page in group]
        ids.sort(key=lambda page_id: (page_id is None, -(page_id or 0)))
        for index, page_id in enumerate(ids):
            is_revisit = index > 0 and len(payload) >= min_bytes
            yield {
                "page_id": page_id,
                "payload_bytes": len(payload),
                "payload_digest": base64.b32encode(
                    hashlib.sha1(payload).digest()
                ).decode(),
                "record_type": "revisit" if is_revisit else "response",
                "refers_to": ids[0] if is_revisit else None,
            }


def read_records_with_stdlib(archive_dir):
    """Yield each record's header fields and content block, using only the standard library."""
    for path in archive_dir.glob("*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            length = int(fields["Content-Length"])
            assert (
                version == "WARC/1.1" and remaining[length : length + 4] == b"\r\n\r\n"
            )
            yield fields | {"block": remaining[:length]}
            remaining = remaining[length + 4 :]


def scan_archive(path, schema: StructType, *filters, **options) -> list[dict]:
    reader = WarcReader({"path": str(path), **options}, schema)
    assert not reader.pushFilters(list(filters))
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [row for batch in batches for row in batch.to_pylist()]


def test_job_matches_python_reference(spark, tiny, tmp_path):
    for pages in (tiny.rows("pages"), make_edge_case_pages()):
        pq.write_table(
            pa.Table.from_pylist(pages, PAGE_SCHEMA), tmp_path / "pages.parquet"
        )
        assert_same_rows(
            jobs.warc_round_trip(spark, str(tmp_path)), expected_records(pages)
        )


def test_archives_are_valid_warc_and_round_trip_all_pages(
    spark, tmp_path, without_broadcasts
):
    pages = make_edge_case_pages()
    timestamp = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    archive_pages(
        with_conflicting_columns(make_pages_df(spark, pages)),
        str(tmp_path),
        9,
        timestamp,
    )
    restored = collect_rows(read_pages(spark, str(tmp_path)))
    columns = ("page_id", "record_type", "refers_to", "payload_bytes")
    assert_same_rows(
        select_fields(restored, *columns),
        select_fields(expected_records(pages, 9), *columns),
    )
    raw_urls = ("about:blank" if page["url"] is None else page["url"] for page in pages)
    escaped_urls = (url.replace("\r\n", "%0D%0A") for url in raw_urls)
    expected_pages = (
        page | {"url": url, "html": page["html"] or ""}
        for page, url in zip(pages, escaped_urls)
    )
    assert_same_rows(select_fields(restored, *PAGE_SCHEMA.names), expected_pages)

    records = {
        fields["WARC-Record-ID"]: fields
        for fields in read_records_with_stdlib(tmp_path)
    }
    assert len(records) == len(pages)
    for record_id, fields in records.items():
        assert re.fullmatch(r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", record_id)
        assert fields["WARC-Date"] == "2024-05-06T07:08:09Z"
        if fields["WARC-Type"] == "revisit":
            original = records[fields["WARC-Refers-To"]]
            assert original["WARC-Target-URI"] == fields["WARC-Refers-To-Target-URI"]
            assert original["block"] == fields["block"] + "<p>Gone 😀".encode()
    with pytest.raises(FileExistsError):
        archive_pages(make_pages_df(spark, pages), str(tmp_path))


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_reads_each_record_once_for_any_partition_size(spark, tmp_path, compression):
    pages_df = make_pages_df(spark, make_edge_case_pages()[:40]).coalesce(1)
    archive_pages(
        pages_df,
        str(tmp_path),
        compression=compression,
        fileBytes=12_000,
        seekBytes=1_500,
    )
    schema = StructType().add("page_id", "long")
    num_files = len([*tmp_path.glob("*.seek")])
    assert num_files > 1
    for size in (100, 1_501, 5_000, 10**6):
        rows = scan_archive(tmp_path, schema, partitionBytes=size)
        assert sorted(row["page_id"] for row in rows) == [*range(40)]
        partitions = WarcReader(
            {"path": str(tmp_path), "partitionBytes": size}, schema
        ).partitions()
        assert len(partitions) == 1 if size == 10**6 else len(partitions) > num_files


@pytest.mark.parametrize("wrap", [bytes, gzip.compress])
def test_reads_third_party_archives(spark, tmp_path, wrap):
    compressed = gzip.compress("café".encode("latin-1"))
    content_type = "Content-Type: application/http"
    chunked_body = b"5;x\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    http_head = b"HTTP/1.1 404 No\nTransfer-Encoding: chunked\nContent-Type: text/html; charset=latin1\n"
    records = [
        record(
            "warcinfo",
            b"software: made-up",
            "WARC-Date: soon",
            "Note: a\r\n\tb",
            "note: c",
        ),
        record(
            "response",
            http_head + b"Content-Encoding: gzip\n\n" + chunked_body,
            content_type,
        ),
        record(
            "response",
            http_head + b"\n<not chunked>",
            content_type,
            "WARC-Date: 2024-01-02T03:04:05Z",
        ),
    ]
    (tmp_path / "a b%20.warc.gz").write_bytes(b"".join(map(wrap, records)))
    schema = (
        "record_type string, date timestamp, note string, http_status int, text string"
    )
    assert [
        tuple(row.values())
        for row in collect_rows(read_warc(spark, str(tmp_path), schema))
    ] == [
        ("warcinfo", None, "a b, c", None, "software: made-up"),
        ("response", None, None, 404, "café"),
        (
            "response",
            datetime(2024, 1, 2, 3, 4, 5, tzinfo=UTC),
            None,
            404,
            "<not chunked>",
        ),
    ]
    full_row = collect_rows(read_warc(spark, str(tmp_path / "a b%20.warc.gz")))[1]
    assert (
        full_row["payload"] == compressed
        and ("content-encoding", "gzip") in full_row["http_headers"]
    )


def test_predicate_pushdown_matches_spark_filter(spark, tmp_path):
    archive_pages(make_pages_df(spark, make_edge_case_pages()), str(tmp_path))
    schema = "record_type string, target_uri string, page_id long, payload_bytes long"
    unfiltered_df = read_warc(spark, str(tmp_path), schema)
    in_memory_df = spark.createDataFrame(unfiltered_df.toArrow())
    for condition in (
        "record_type = 'revisit' AND page_id BETWEEN 150 AND 204",
        "page_id NOT IN (1, 2) AND page_id < 9 AND target_uri LIKE 'http://a%'",
        "NOT page_id <=> 204 AND target_uri LIKE '%e' AND target_uri NOT LIKE '%twi%'",
        "page_id IS NULL",
    ):
        pushdown_df = read_warc(spark, str(tmp_path), schema, condition)
        assert (
            not re.search(r"\bFilter \(", get_executed_plan(pushdown_df))
            and pushdown_df.count()
        )
        assert_same_rows(pushdown_df, in_memory_df.filter(condition))

    def filter_and_union(df):
        return df.filter(F.col("page_id") == 1).union(df.filter("payload_bytes = 0"))

    assert_same_rows(filter_and_union(unfiltered_df), filter_and_union(in_memory_df))
    assert unfiltered_df.count() == len(make_edge_case_pages())


def test_pruned_or_filtered_payloads_are_not_decompressed(spark, tmp_path):
    corrupt_member = bytearray(
        compress_gzip_member(record("resource", generate_text(7, 5_000).encode()))
    )
    corrupt_member[-2_000:] = b"\xff" * 2_000
    (tmp_path / "x.warc.gz").write_bytes(
        corrupt_member + compress_gzip_member(record("metadata", b"fine"))
    )
    assert read_warc(spark, str(tmp_path), HEADER_COLUMNS).count() == 2
    [row] = collect_rows(
        read_warc(spark, str(tmp_path), where="record_type != 'resource'")
    )
    assert row["payload"] == b"fine"


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    path = tmp_path / "x.warc"
    schema = StructType().add("record_type", "string")
    full_record = record(
        "resource", generate_text(8).encode(), "WARC-Payload-Digest: sha1:" + "A" * 32
    )
    truncated = [
        full_record[:20],
        full_record[:-9],
        gzip.compress(full_record)[:-30],
        compress_gzip_member(full_record)[:-30],
    ]
    for content in (
        *truncated,
        full_record + b"junk",
        gzip.compress(full_record * 2),
        b"WARC/1.0\r\n\r\n",
    ):
        path.write_bytes(content)
        with pytest.raises(CorruptArchiveError, match="x.warc"):
            scan_archive(tmp_path, schema)
    path.write_bytes(full_record)
    assert len(scan_archive(tmp_path, schema, api.IsNotNull(("record_type",)))) == 1
    with pytest.raises(PythonException, match="does not match its digest"):
        read_warc(spark, str(tmp_path), verify_digests=True).collect()


def test_only_committed_task_attempt_is_published(tmp_path):
    headers = pa.array([{"WARC-Type": "resource"}], pa.map_(pa.string(), pa.string()))
    batch = pa.record_batch(
        {"headers": headers, "http_head": [None], "payload": [b"once"]}
    )
    writer = WarcWriter({"path": str(tmp_path)})
    schema = StructType().add("payload", "binary")
    _, retry_commit_message = (writer.write(iter([batch])) for _ in range(2))
    assert scan_archive(tmp_path, schema) == []
    writer.commit([retry_commit_message, None])
    assert scan_archive(tmp_path, schema) == [{"payload": b"once"}]
