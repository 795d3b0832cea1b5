"""Align two tokenizations of a corpus by coalescing the tokens' byte intervals.

Tokens from both tokenizers are sorted by start offset. A new group begins when a start offset
reaches the running maximum of all earlier end offsets. Within a group, each token overlaps the most
recent token from the other tokenizer. This takes linear time regardless of group length.

Texts are encoded once and materialized in blocks, each with its own id pair counts. Spark sums the
counts, and a second pass over the blocks attaches the corpus-wide pair count to every link (two
overlapping tokens).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from metriclode.llm import arrays
from metriclode.llm.batches import (
    BINARY,
    LONG,
    SMALL_BATCH_CONF,
    BatchSchema,
    bounded_batches,
    map_batches,
    worker_tool,
)
from metriclode.llm.columns import PassthroughColumns
from metriclode.llm.tokenizer_pair import PairEncoder, TokenizerPair, TokenBatch
from metriclode.operators.skew import skew_safe_join
from metriclode.sources.workspace import configured, materialize

# An id pair is packed into one integer: the A id in the high bits, the B id in the low bits.
_ID_BITS = 32
_INT_LIST = pa.list_(pa.int32())
_PACKED_COLUMNS = ("a_ids", "a_counts", "b_ids", "b_counts")
_NEXT_TOKEN, _NEXT_SIDE, _NEXT_GROUP, _TEXT_END = range(4)
_SEPARATORS = (",", "|", ";", "")


class CoalescedIntervals(NamedTuple):
    """Group boundaries as A and B token offsets (including the end of the last group), and the A
    and B token indices of every link.
    """

    a_borders: np.ndarray
    b_borders: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def coalesce_intervals(
    a_widths: np.ndarray, b_widths: np.ndarray
) -> CoalescedIntervals:
    """Compute the groups and links of two tokenizations of the same bytes from token widths."""
    ends = np.concatenate(
        [np.cumsum(widths, dtype=np.int32) for widths in (a_widths, b_widths)]
    )
    starts = ends - np.concatenate([a_widths, b_widths])
    is_b = np.arange(len(ends), dtype=np.int32) >= len(a_widths)
    order = np.lexsort((is_b, starts))
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = starts[order[1:]] >= np.maximum.accumulate(ends[order[:-1]])

    is_b = is_b[order]
    latest_a, latest_b = (np.cumsum(mask, dtype=np.int32) - 1 for mask in (~is_b, is_b))
    return CoalescedIntervals(
        np.append(latest_a[is_group_start], len(a_widths)),
        np.append(latest_b[is_group_start] + 1, len(b_widths)),
        latest_a[~is_group_start],
        latest_b[~is_group_start],
    )


class _TokenWidths(NamedTuple):
    """Token lengths in bytes for both vocabularies, indexed by token id."""

    a: np.ndarray
    b: np.ndarray

    def align(
        self, a: TokenBatch, b: TokenBatch
    ) -> tuple[CoalescedIntervals, np.ndarray]:
        """Return a block's alignment and each link's id pair. Groups never span two texts."""
        intervals = coalesce_intervals(self.a[a.ids], self.b[b.ids])
        return (
            intervals,
            a.ids[intervals.link_a].astype(np.int64) << _ID_BITS
            | b.ids[intervals.link_b],
        )


class _PairCounts(NamedTuple):
    """Sorted id ``pairs`` with their corpus-wide ``links`` counts and ``is_best`` flags."""

    pairs: np.ndarray
    links: np.ndarray
    is_best: np.ndarray


@dataclass(frozen=True)
class Alignment:
    """A corpus encoded by both tokenizers, with the link count of each id pair."""

    blocks: DataFrame
    totals: DataFrame
    widths: _TokenWidths

    def id_pairs(self) -> DataFrame:
        """Return each linked ``a_id`` and ``b_id`` with its ``links`` count and ``is_best`` flag.

        ``is_best`` marks the pairs with the highest count for their B id, including ties. These
        pairs map one vocabulary onto the other.
        """
        pair = F.col("pair")
        return self.totals.select(
            F.shiftright(pair, _ID_BITS).cast("int").alias("a_id"),
            (pair % (1 << _ID_BITS)).cast("int").alias("b_id"),
            "links",
            "is_best",
        )

    def documents(self, broadcast_pairs: int = 2_000_000) -> DataFrame:
        """Return one row per input row, with these array columns in text order:

        - ``a_ids`` and ``b_ids``;
        - ``group_ends``: byte offsets in the space-prefixed text where both tokenizers end a token;
        - ``link_a`` and ``link_b``: zero-based indices of each pair of overlapping tokens;
        - ``link_counts`` and ``link_is_best``: the :meth:`id_pairs` values for each link.

        ``groups`` formats the ids by group, as in ``a1,a2|b1;a3|b2,b3``.

        Args:
            broadcast_pairs: Maximum number of id pairs (17 bytes each) to broadcast. Above this,
                the counts are joined to the blocks instead. Does not affect the result.
        """
        fields = ["pair", "links", "is_best"]
        widths = self.widths
        blocks_df = self.blocks.select("block", "doc_ids", *_PACKED_COLUMNS)
        if self.totals.count() <= broadcast_pairs:
            table = self.totals.select(*fields).toArrow().sort_by("pair")
            columns = (column.to_numpy() for column in table.columns)
            totals_broadcast = blocks_df.sparkSession.sparkContext.broadcast(
                _PairCounts(*columns)
            )
            return _expand_blocks(
                blocks_df, widths, lambda block: totals_broadcast.value
            )

        def get_block_totals(block: pa.RecordBatch) -> _PairCounts:
            columns = block["totals"].flatten().flatten()
            return _PairCounts(
                *(column.to_numpy(zero_copy_only=False) for column in columns)
            )

        block_pairs_df = self.blocks.select("block", F.explode("pairs").alias("pair"))
        block_totals_df = (
            block_pairs_df.join(self.totals.hint("merge"), "pair")
            .groupBy("block")
            .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("totals"))
        )
        return _expand_blocks(
            blocks_df.join(block_totals_df.hint("merge"), "block", "left"),
            widths,
            get_block_totals,
        )


def align_tokenizers(
    docs: DataFrame, pair: TokenizerPair, block_bytes: int = 1 << 20
) -> Alignment:
    """Encode each ``text``, prefixed with a space, with both tokenizers and count linked id pairs.

    Special token strings are treated as plain text. A text has no tokens if it is null or empty, or
    if it does not round-trip through both tokenizers, as with U+2581 or invalid UTF-8. Duplicate
    rows are each counted and returned, and ``doc_id`` is passed through, even if null. A text
    longer than ``block_bytes`` forms its own block, which needs about 100 times its size in memory.
    Other columns are ignored, and empty input returns empty results.
    """
    spark = docs.sparkSession
    texts_df = PassthroughColumns(docs, "doc_id", "text").rows.select("doc_id", "text")
    tokenizers_broadcast = spark.sparkContext.broadcast(pair)
    token_bytes = PairEncoder(pair).token_bytes
    widths = _TokenWidths(
        *(
            np.diff(arrays.bytes_and_offsets(vocab)[1]).astype(np.int32)
            for vocab in token_bytes
        )
    )
    schema = BatchSchema(
        doc_ids=pa.list_(to_arrow_type(texts_df.schema["doc_id"].dataType)),
        **dict.fromkeys(_PACKED_COLUMNS, BINARY),
        pairs=pa.list_(LONG),
        links=_INT_LIST,
    )

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", block_bytes):
            a, b = worker_tool(PairEncoder, tokenizers_broadcast.value).encode(
                batch["text"]
            )
            distinct_pairs, pair_codes = arrays.factorize(widths.align(a, b)[1])
            yield schema.of_columns(
                arrays.to_list_array(batch["doc_id"], [len(batch)]),
                *([arrays.pack(values)] for values in (*a, *b)),
                [distinct_pairs],
                [np.bincount(pair_codes).astype(np.int32)],
            )

    # Block ids are materialized, so they stay stable when a downstream stage is retried.
    encoded_df = map_batches(texts_df, encode_blocks, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )
    with configured(spark, SMALL_BATCH_CONF):
        blocks_df = materialize(encoded_df, arrays.PACKED_PARQUET_OPTIONS)
    return Alignment(blocks_df, materialize(_aggregate_pair_counts(blocks_df)), widths)


def _aggregate_pair_counts(blocks_df: DataFrame) -> DataFrame:
    counts_df = materialize(
        blocks_df.select(F.inline(F.arrays_zip("pairs", "links")))
        .groupBy(F.col("pairs").alias("pair"))
        .agg(F.sum("links").alias("links"))
    ).withColumn("b_id", F.col("pair") % (1 << _ID_BITS))
    max_counts_df = counts_df.groupBy("b_id").agg(F.max("links").alias("highest"))
    is_best = (F.col("links") == F.col("highest")).alias("is_best")
    return skew_safe_join(counts_df, max_counts_df, "b_id").select(
        "pair", "links", is_best
    )


def _expand_blocks(
    blocks_df: DataFrame,
    widths: _TokenWidths,
    get_totals: Callable[[pa.RecordBatch], _PairCounts],
) -> DataFrame:
    schema = BatchSchema(
        doc_id=to_arrow_type(blocks_df.schema["doc_ids"].dataType.elementType),
        a_ids=_INT_LIST,
        b_ids=_INT_LIST,
        groups=pa.string(),
        group_ends=_INT_LIST,
        link_a=_INT_LIST,
        link_b=_INT_LIST,
        link_counts=pa.list_(LONG),
        link_is_best=pa.list_(pa.bool_()),
    )

    def unpack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (batch.slice(row, 1) for row in range(len(batch))):
                unpacked = [
                    arrays.unpack(block[name][0].as_py()) for name in _PACKED_COLUMNS
                ]
                a, b = (
                    TokenBatch(unpacked[i].astype(np.int32), unpacked[i + 1])
                    for i in (0, 2)
                )
                columns = _build_document_columns(a, b, widths, get_totals(block))
                yield schema.of_columns(block["doc_ids"].flatten(), *columns)

    return map_batches(blocks_df, unpack_documents, schema)


def _build_document_columns(
    a: TokenBatch, b: TokenBatch, widths: _TokenWidths, totals: _PairCounts
) -> list[pa.Array]:
    intervals, linked_pairs = widths.align(a, b)
    distinct_pairs, pair_codes = arrays.factorize(linked_pairs)
    totals_idx = np.searchsorted(totals.pairs, distinct_pairs)
    a_offsets = arrays.lengths_to_offsets(a.counts)
    b_offsets = arrays.lengths_to_offsets(b.counts)
    groups_per_doc = np.diff(np.searchsorted(intervals.a_borders, a_offsets))
    links_per_doc = a.counts + b.counts - groups_per_doc
    byte_offsets = arrays.lengths_to_offsets(widths.a[a.ids])

    def to_relative_offsets(
        values: np.ndarray, doc_offsets: np.ndarray, counts: np.ndarray
    ) -> pa.Array:
        return arrays.to_list_array(
            (values - np.repeat(doc_offsets[:-1], counts)).astype(np.int32), counts
        )

    return [
        arrays.to_list_array(*a),
        arrays.to_list_array(*b),
        _format_groups(a, b, intervals, max(map(len, widths))),
        to_relative_offsets(
            byte_offsets[intervals.a_borders[1:]],
            byte_offsets[a_offsets],
            groups_per_doc,
        ),
        to_relative_offsets(intervals.link_a, a_offsets, links_per_doc),
        to_relative_offsets(intervals.link_b, b_offsets, links_per_doc),
        arrays.to_list_array(totals.links[totals_idx][pair_codes], links_per_doc),
        arrays.to_list_array(totals.is_best[totals_idx][pair_codes], links_per_doc),
    ]


def _format_groups(
    a: TokenBatch, b: TokenBatch, intervals: CoalescedIntervals, vocabulary_size: int
) -> pa.Array:
    """Format each text as a string of decimal token ids and separators, ordered by group."""
    a_positions = np.arange(len(a.ids)) + np.repeat(
        intervals.b_borders[:-1], np.diff(intervals.a_borders)
    )
    b_positions = np.arange(len(b.ids)) + np.repeat(
        intervals.a_borders[1:], np.diff(intervals.b_borders)
    )
    merged_ids = np.empty(len(a.ids) + len(b.ids), np.int32)
    merged_ids[a_positions], merged_ids[b_positions] = a.ids, b.ids
    separators = np.full(len(merged_ids), _NEXT_TOKEN, np.int32)
    separators[intervals.a_borders[1:] + intervals.b_borders[:-1] - 1] = _NEXT_SIDE
    separators[intervals.a_borders[1:] + intervals.b_borders[1:] - 1] = _NEXT_GROUP
    text_offsets = arrays.lengths_to_offsets(a.counts + b.counts)
    separators[text_offsets[text_offsets > 0] - 1] = _TEXT_END
    token_strings = _build_token_strings(vocabulary_size).take(
        merged_ids * len(_SEPARATORS) + separators
    )
    data, byte_offsets = arrays.bytes_and_offsets(token_strings)
    return arrays.to_binary_array(data, np.diff(byte_offsets[text_offsets])).cast(
        pa.string()
    )


@lru_cache(maxsize=1)
def _build_token_strings(count: int) -> pa.Array:
    return pa.array(
        [
            f"{token_id}{separator}"
            for token_id in range(count)
            for separator in _SEPARATORS
        ]
    )
