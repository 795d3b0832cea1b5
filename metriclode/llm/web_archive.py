"""Write web pages to WARC archives with payload deduplication, and read them back."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metriclode.llm.batches import SMALL_BATCH_CONF
from metriclode.llm.columns import PassthroughColumns, text_or_empty
from metriclode.llm.keepers import mark_representatives
from metriclode.llm.warc_records import HTTP_RESPONSE
from metriclode.llm.warc_source import ALL_COLUMNS, WarcSource, get_total_archive_bytes
from metriclode.operators.sieve import mark_possible_matches
from metriclode.operators.skew import skew_safe_join
from metriclode.sources.filesystem import Location, mark_complete
from metriclode.sources.shipping import register_source
from metriclode.sources.workspace import configured, materialize, scratch_scope

# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
_MIN_PARTITION_BYTES = 1 << 20


def read_warc(
    spark: SparkSession,
    path: str,
    columns: str = ALL_COLUMNS,
    where: Column | str | None = None,
    verify_digests: bool = False,
    partition_bytes: int | None = None,
) -> DataFrame:
    """Read the archives at or under ``path``, one row per record; empty if there are no archives.

    A corrupt record fails the job with its file and offset. Filter pushdown for Python data sources
    is enabled for the whole session, because Spark only reads that setting at execution time.

    Args:
        columns: A DDL schema of :class:`WarcSource` columns. If it contains only header columns,
            no block is decoded.
        where: A row filter. Predicates on header columns are evaluated before the block is read.
        verify_digests: Fail if a matching record's payload does not match its SHA-1 digest.
        partition_bytes: Target partition size. Defaults to an even split across all cores, capped
            at ``spark.sql.files.maxPartitionBytes``.
    """
    register_source(spark, WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    location = Location(spark, path).uri()
    if partition_bytes is None:
        bytes_per_core = (
            get_total_archive_bytes(location) // spark.sparkContext.defaultParallelism
        )
        max_partition_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        partition_bytes = min(
            max(bytes_per_core, _MIN_PARTITION_BYTES), max_partition_bytes
        )
    records_df = spark.read.load(
        location,
        WarcSource.name(),
        columns,
        partitionBytes=partition_bytes,
        verifyDigests=verify_digests,
    )
    filtered_df = records_df if where is None else records_df.filter(where)
    # Spark 4.1 keeps one set of pushed predicates per loaded Python source, so one query's filters
    # would leak into every other query on it. This generator blocks pushdown of later predicates.
    return filtered_df.select(F.inline(F.array(F.struct("*"))))


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    **options: str | int,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    The payload is the full HTML in UTF-8, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id`` becomes a response,
    and the others become revisits that refer to it. A null id ranks last and its header field is
    omitted. Among duplicate rows, exactly one becomes the response. A null URL is written as
    ``about:blank``, and control characters in URLs are percent-encoded. Other columns are ignored,
    and an empty input produces a directory with no archives.

    Args:
        captured_at: The capture timestamp of all records. Defaults to the current time.
        options: Write options for :class:`WarcSource`.

    Raises:
        FileExistsError: If the directory contains anything other than hidden files, such as the
            staging files of an interrupted run.
    """
    spark = pages.sparkSession
    target = Location(spark, folder)
    if any(not name.startswith(".") for name in target.names()):
        raise FileExistsError(f"{folder} is not empty")
    register_source(spark, WarcSource)
    payloads_df = PassthroughColumns(pages, "page_id", "url", "html").rows.select(
        F.struct(
            "page_id", F.coalesce("url", F.lit(_PLACEHOLDER_URL)).alias("url")
        ).alias("page"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    with scratch_scope(), configured(spark, SMALL_BATCH_CONF):
        records_df = _to_warc_records(
            _mark_duplicate_payloads(payloads_df, min_revisit_bytes), captured_at
        )
        records_df.write.save(target.uri(), WarcSource.name(), "append", **options)
    mark_complete(spark, folder)


def _mark_duplicate_payloads(df: DataFrame, min_bytes: int) -> DataFrame:
    """Add a ``content`` digest to candidate duplicates and the ``original`` page to revisits.

    A first pass counts 64-bit payload hashes, so pages with a unique hash bypass deduplication.
    """
    hashed_df = df.withColumn("hash", F.xxhash64("payload"))
    meets_min_size = F.octet_length("payload") >= min_bytes
    duplicates_df = (
        hashed_df.filter(meets_min_size)
        .groupBy("hash")
        .count()
        .filter(F.col("count") > 1)
    )
    if (duplicate_hashes_df := materialize(duplicates_df.select("hash"))).isEmpty():
        null_page = F.lit(None).cast(df.schema["page"].dataType)
        return df.withColumns(
            {"content": F.lit(None).cast("string"), "original": null_page}
        )
    marked_df = mark_possible_matches(hashed_df, duplicate_hashes_df, "is_suspect")
    is_candidate = F.col("is_suspect") & meets_min_size
    # SHA-1 has known collisions, so compare payloads by SHA-256.
    candidates_df = marked_df.filter(is_candidate).select(
        F.col("page").alias("doc_id"),
        "payload",
        F.sha2("payload", 256).alias("content"),
    )
    page_id = F.col("doc_id.page_id")
    grouped_df = mark_representatives(
        candidates_df, "content", F.isnull(page_id), F.bitwise_not(page_id)
    ).select(
        F.col("doc_id").alias("page"),
        "payload",
        "content",
        F.when(~F.col("kept"), F.col("keep_id")).alias("original"),
    )
    non_candidates_df = marked_df.filter(~is_candidate).select(*df.columns)
    return grouped_df.unionByName(non_candidates_df, allowMissingColumns=True)


def _to_warc_records(df: DataFrame, captured_at: datetime | None) -> DataFrame:
    """Convert pages to the input schema of the WARC writer.

    A response that may have revisits derives its record id from its content digest, so the
    revisits can compute the same id.
    """
    date = F.lit(
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    is_revisit = F.col("original").isNotNull()
    has_digest = F.col("content").isNotNull()
    salted_hash = F.md5(F.concat(F.lit(uuid.uuid4().hex), "content"))
    content_id = F.regexp_replace(
        salted_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    record_id = F.when(has_digest & ~is_revisit, content_id).otherwise(F.uuid())
    revisit_fields = {
        "WARC-Profile": F.lit(_IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.format_string("<urn:uuid:%s>", content_id),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": date,
    }
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.format_string("<urn:uuid:%s>", record_id),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("page.url"),
        **{name: F.when(is_revisit, value) for name, value in revisit_fields.items()},
        "Page-ID": F.col("page.page_id").cast("string"),
        "Content-Type": F.lit(HTTP_RESPONSE),
    }
    return df.select(
        F.map_from_arrays(F.lit([*fields]), F.array(*fields.values())).alias("headers"),
        F.format_string(_HTTP_HEADER_TEMPLATE, F.octet_length("payload"))
        .cast("binary")
        .alias("http_head"),
        "payload",
    )


def read_pages(spark: SparkSession, path: str, with_html: bool = True) -> DataFrame:
    """Return one row per response or revisit, joining each revisit to the response it refers to.

    The columns are ``page_id``, ``url``, ``record_type``, ``payload_digest``, ``refers_to`` (the
    ``page_id`` of a revisit's response), and the ``payload_bytes`` and ``html`` of the full
    payload. The last three are null for a revisit whose response is not under ``path``. Every
    payload is verified against its digest.

    Args:
        with_html: If false, omit ``html`` so payloads never leave the task that reads them.
    """
    base_schema = (
        "page_id long, target_uri string, record_type string, payload_digest string"
    )
    payload_columns = ["payload_bytes", "html"] if with_html else ["payload_bytes"]

    def load_records(record_type: str, schema: str) -> DataFrame:
        df = read_warc(spark, path, schema, F.col("record_type") == record_type, True)
        return materialize(df.withColumnsRenamed({"target_uri": "url", "text": "html"}))

    payload_schema = (
        "payload_bytes long, text string" if with_html else "payload_bytes long"
    )
    responses_df = load_records(
        "response", f"{base_schema}, record_id string, {payload_schema}"
    )
    revisits_df = load_records("revisit", f"{base_schema}, refers_to string")
    originals_df = responses_df.select(
        "record_id", F.col("page_id").alias("refers_to"), *payload_columns
    )
    references_df = revisits_df.withColumnRenamed("refers_to", "record_id")
    marked_df = mark_possible_matches(
        originals_df, references_df.select("record_id"), "is_needed"
    )
    resolved_df = skew_safe_join(
        references_df, marked_df.filter("is_needed"), "record_id", "left"
    )
    return resolved_df.unionByName(responses_df, allowMissingColumns=True).select(
        "page_id", "url", "record_type", "payload_digest", "refers_to", *payload_columns
    )
