"""Store a corpus as a single stream of token ids in grammar-compressed shards.

A store is a directory containing two Parquet tables:

``shards``
    One row per shard: its ``doc_ids`` and ``doc_tokens``, and the arrays of its Re-Pair
    :class:`~metriclode.llm.grammar.Grammar`, each packed by :func:`~metriclode.llm.arrays.pack`.
``index``
    Each shard's ``start`` offset in the stream and its ``n_tokens``. This table is written last.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metriclode.llm import arrays
from metriclode.llm.batches import (
    BINARY,
    LONG,
    BatchSchema,
    bounded_batches,
    iter_rows,
    map_batches,
    worker_tool,
)
from metriclode.llm.columns import PassthroughColumns
from metriclode.llm.grammar import Grammar, compress
from metriclode.llm.tokenizing import BatchTokenizer
from metriclode.operators.skew import with_running_total
from metriclode.sources.files import save_table, write_parquet
from metriclode.sources.filesystem import join_path

_SHARD_LAYOUT = BatchSchema(
    n_tokens=LONG,
    doc_ids=pa.list_(LONG),
    doc_tokens=pa.list_(LONG),
    **dict.fromkeys(Grammar._fields, BINARY),
)
_DOCUMENT_LAYOUT = BatchSchema(
    doc_id=LONG, start=LONG, n_tokens=LONG, token_bytes=BINARY
)
_TOKEN_RANGE_LAYOUT = BatchSchema(start=LONG, token_ids=pa.list_(LONG))


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int = 0,
    shard_bytes: int = 2 << 20,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    Null or empty text is stored as just ``end_id``. Null ``doc_id`` values sort last, ties are
    broken by a hash of the text, and duplicate rows are preserved. Other columns are ignored, and
    empty input produces an empty store. Any existing store in ``folder`` is overwritten.

    Args:
        tokenizer_file: Path to a ``tokenizers`` library definition. Only the driver reads it.
        shard_bytes: Approximate bytes of text per shard. Documents are never split across shards.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def compress_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", shard_bytes):
            ids, lengths = worker_tool(
                BatchTokenizer, tokenizer_broadcast.value
            ).encode(batch["text"])
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            packed = map(arrays.pack, compress(ids))
            yield _SHARD_LAYOUT.of_rows(
                [(len(ids), batch["doc_id"].to_pylist(), lengths + 1, *packed)]
            )

    sort_keys = (F.asc_nulls_last("doc_id"), "tie_break")
    sorted_df = (
        PassthroughColumns(docs, "doc_id", "text")
        .rows.select("doc_id", "text", F.xxhash64("text").alias("tie_break"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    # Shard ids increase in sort order across partitions and are stable once written.
    shards_df = map_batches(sorted_df, compress_shards, _SHARD_LAYOUT)
    shards_df = shards_df.withColumn("shard", F.monotonically_increasing_id())
    saved_df = save_table(
        shards_df, join_path(folder, "shards"), options=arrays.PACKED_PARQUET_OPTIONS
    )

    n_tokens = F.col("n_tokens")
    end_offsets_df = with_running_total(
        saved_df.select("shard", n_tokens), [], ["shard"], n_tokens, "end"
    )
    index_df = end_offsets_df.select(
        "shard", (F.col("end") - n_tokens).alias("start"), n_tokens
    )
    write_parquet(index_df, join_path(folder, "index"))


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset, ``n_tokens`` and ``token_bytes``.

    ``token_bytes`` holds the token ids, including the end id, as little-endian uint32 values.
    """

    def decompress_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _unpack_grammars(batches):
            lengths = np.array(shard["doc_tokens"])
            ids = grammar.expand()
            starts = shard["start"] + arrays.lengths_to_offsets(lengths)[:-1]
            token_bytes = arrays.to_binary_array(ids, lengths * ids.itemsize)
            yield _DOCUMENT_LAYOUT.of_columns(
                shard["doc_ids"], starts, lengths, token_bytes
            )

    shards_df, index_df = _read_shards_and_index(spark, folder)
    return map_batches(
        shards_df.join(index_df, "shard"), decompress_shards, _DOCUMENT_LAYOUT
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the ``token_ids`` at offsets ``[start, stop)``, as one row per overlapping shard.

    Only those shards are read, and only the grammar rules that cover the range are expanded.
    """

    def extract_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _unpack_grammars(batches):
            local_start = max(start - shard["start"], 0)
            ids = grammar.extract(
                local_start, min(stop - shard["start"], shard["n_tokens"])
            )
            yield _TOKEN_RANGE_LAYOUT.of_rows([(shard["start"] + local_start, ids)])

    shards_df, index_df = _read_shards_and_index(spark, folder)
    shard_end = F.col("start") + F.col("n_tokens")
    overlapping_df = index_df.filter(
        F.greatest("start", F.lit(start)) < F.least(shard_end, F.lit(stop))
    )
    shard_id_bounds = overlapping_df.agg(F.min("shard"), F.max("shard")).first()
    selected_df = shards_df.filter(F.col("shard").between(*shard_id_bounds)).join(
        overlapping_df, "shard"
    )
    return map_batches(selected_df, extract_range, _TOKEN_RANGE_LAYOUT)


def _read_shards_and_index(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    shards_df, index_df = (
        spark.read.parquet(join_path(folder, name)) for name in ("shards", "index")
    )
    return shards_df.drop("n_tokens"), index_df


def _unpack_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for shard in iter_rows(batches):
        yield shard, Grammar(*(arrays.unpack(shard[name]) for name in Grammar._fields))
