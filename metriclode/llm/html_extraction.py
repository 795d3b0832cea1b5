"""Extract the main text of web pages using wrappers inferred from all pages of each host.

Each task pre-aggregates its pages into one partial wrapper per host, and the partial wrappers are
merged in two stages. Inference therefore never shuffles pages, and even a skewed host with a third
of all pages produces only one row per task. During extraction, a task receives each wrapper once,
before its pages for that host.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metriclode.functions.columns import null_safe_join
from metriclode.llm import html_wrappers
from metriclode.llm.batches import (
    BINARY,
    LONG,
    BatchSchema,
    bounded_batches,
    iter_rows,
    map_batches,
)
from metriclode.llm.columns import PassthroughColumns
from metriclode.llm.html_content import extract_article_text
from metriclode.llm.html_tokens import parse_page
from metriclode.llm.html_wrappers import Term
from metriclode.operators.skew import find_hot_keys
from metriclode.sources.sizes import is_broadcastable
from metriclode.sources.workspace import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_BATCH_BYTES = 2 << 20
# A task that exceeds either limit flushes its partial wrappers and starts new ones.
_TERMS_PER_TASK = 100_000
_HASHES_PER_TASK = 1_200_000
_MERGE_SALTS = 64

_WRAPPER_LAYOUT = BatchSchema(host=pa.string(), wrapper=BINARY)
_TEXT_LAYOUT = BatchSchema(page_id=LONG, url=pa.string(), text=pa.string())


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one serialized ``wrapper`` per ``host`` from ``page_id``, ``url`` and ``html`` columns.

    Use ``html_wrappers.loads(wrapper).pattern()`` to inspect a wrapper as a regular expression.
    """
    partial_df = map_batches(
        _with_host(pages).dropna(subset="host"),
        _build_partial_wrappers,
        _WRAPPER_LAYOUT,
    )
    salt = F.spark_partition_id() % _MERGE_SALTS
    salted_df = partial_df.withColumn("salt", salt).repartition("host", "salt")
    merged_df = map_batches(
        salted_df.sortWithinPartitions("host", "wrapper"),
        _merge_wrappers,
        _WRAPPER_LAYOUT,
    )
    by_host_df = merged_df.repartition("host").sortWithinPartitions("host", "wrapper")
    return materialize(
        map_batches(
            by_host_df,
            lambda batches: _merge_wrappers(batches, is_last=True),
            _WRAPPER_LAYOUT,
        )
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and text length ``n_chars``.

    The text is the article and its headline, with boilerplate, template text, scripts and markup
    removed. Character references are decoded and whitespace is collapsed to single spaces.

    Null, empty and textless pages produce an empty string, and malformed HTML is parsed on a
    best-effort basis. A page whose URL is null or whose host has no wrapper is analyzed on its own.
    Each input row produces one output row, regardless of its id. Ties between candidate containers
    are broken by the most direct text, then by document order. Pages are parsed in full at any
    length or depth and need tens of times their size in memory. Other columns are ignored, empty
    input gives an empty result, and the result does not depend on the input partitioning.

    Args:
        wrappers: The output of :func:`infer_wrappers`. Inferred from ``pages`` by default.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    pages_with_host = _with_host(pages)
    if is_broadcastable(wrappers):
        wrapper_columns = wrappers.select("host", "wrapper").toArrow().to_pydict()
        broadcast_wrappers = pages.sparkSession.sparkContext.broadcast(
            dict(zip(*wrapper_columns.values()))
        )
        text_df = map_batches(
            pages_with_host,
            lambda batches: _extract_with_lookup(batches, broadcast_wrappers.value),
            _TEXT_LAYOUT,
        )
    else:
        text_df = map_batches(
            _union_pages_with_wrappers(pages_with_host, wrappers),
            _extract_from_sorted_batches,
            _TEXT_LAYOUT,
        )
    return text_df.withColumn("n_chars", F.length("text").cast("long"))


def _union_pages_with_wrappers(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Union pages and wrappers, partitioned by host with each wrapper sorted before its pages.

    Skewed hosts are salted, and their wrappers are replicated to every salt.
    """
    hot_hosts = F.broadcast(materialize(find_hot_keys(pages, ["host"])))
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_pages = null_safe_join(pages, hot_hosts, ["host"], "left").withColumn(
        "salt", F.pmod(F.xxhash64(F.spark_partition_id(), "page_id", "url"), num_salts)
    )
    replicated_wrappers = null_safe_join(
        wrappers, hot_hosts, ["host"], "left"
    ).withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    union_df = salted_pages.unionByName(
        replicated_wrappers, allowMissingColumns=True
    ).repartition("host", "salt")
    return union_df.sortWithinPartitions("host", F.isnull("wrapper"))


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))
    df = PassthroughColumns(pages, "page_id", "url", "html").rows
    return df.select("page_id", "url", "html", host.alias("host"))


def _build_partial_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def serialize_wrappers() -> pa.RecordBatch:
        return _WRAPPER_LAYOUT.of_columns(
            [*wrappers], [*map(html_wrappers.dumps, wrappers.values())]
        )

    wrappers: dict[str, Term] = defaultdict(lambda: Term("page"))
    for batch in bounded_batches(batches, "html", _BATCH_BYTES):
        for host, markup in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            html_wrappers.generalize(wrappers[host], parse_page(markup))
        hash_counts = [
            len(t.digests) + len(t.pages)
            for wrapper in wrappers.values()
            for t in wrapper.walk()
        ]
        if len(hash_counts) > _TERMS_PER_TASK or sum(hash_counts) > _HASHES_PER_TASK:
            yield serialize_wrappers()
            wrappers.clear()
    yield serialize_wrappers()


def _merge_wrappers(
    batches: Iterator[pa.RecordBatch], is_last: bool = False
) -> Iterator[pa.RecordBatch]:
    for host, rows in groupby(iter_rows(batches), itemgetter("host")):
        wrapper = html_wrappers.loads(next(rows)["wrapper"])
        for row in rows:
            html_wrappers.generalize(wrapper, html_wrappers.loads(row["wrapper"]))
        if is_last:
            html_wrappers.finalize_wrapper(wrapper)
        yield _WRAPPER_LAYOUT.of_rows([(host, html_wrappers.dumps(wrapper))])


def _extract_with_lookup(
    batches: Iterator[pa.RecordBatch], wrappers_by_host: Mapping[str, bytes]
) -> Iterator[pa.RecordBatch]:
    load_wrapper = lru_cache(maxsize=128)(html_wrappers.loads)
    for batch in bounded_batches(batches, "html", _BATCH_BYTES):
        yield _TEXT_LAYOUT.of_rows(
            _extract_page_text(
                row,
                (
                    load_wrapper(wrappers_by_host[row["host"]])
                    if row["host"] in wrappers_by_host
                    else None
                ),
            )
            for row in batch.to_pylist()
        )


def _extract_from_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    wrapper_cache: dict[str, Term] = {}
    for batch in bounded_batches(batches, "html", _BATCH_BYTES):
        output_rows = []
        for row in batch.to_pylist():
            if row["wrapper"] is None:
                output_rows.append(
                    _extract_page_text(row, wrapper_cache.get(row["host"]))
                )
            elif row["host"] not in wrapper_cache:
                wrapper_cache = {row["host"]: html_wrappers.loads(row["wrapper"])}
        yield _TEXT_LAYOUT.of_rows(output_rows)


def _extract_page_text(row: dict, wrapper: Term | None) -> tuple:
    page = parse_page(row["html"])
    return row["page_id"], row["url"], extract_article_text(page, wrapper or page)
