"""Build a vocabulary from a corpus's training texts and encode all texts as word ids.

Ids start at 1 in descending order of frequency, and 0 represents any out-of-vocabulary word. This
makes ids compress well and lets a word's count be derived from its id and a small lookup table.
The vocabulary itself stays distributed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metriclode.llm import arrays
from metriclode.llm.batches import (
    BINARY,
    DOUBLE,
    LONG,
    BatchSchema,
    bounded_batches,
    iter_rows,
    map_batches,
    map_cogroups,
    map_groups,
)
from metriclode.llm.columns import PassthroughColumns
from metriclode.llm.totals import (
    COUNT_RESPONSE_LAYOUT,
    COUNT_REQUEST_LAYOUT,
    ShardedCounters,
)
from metriclode.llm.words import split_words
from metriclode.sources.workspace import materialize, release_materialized

# End-of-text token. Words never contain a line feed, so no word has this hash.
_END_TOKEN_HASH = np.uint64(xxhash.xxh3_64_intdigest(b"\n"))
_BASELINE_PSEUDO_COUNT = 0.1
_BLOCKS_PER_COUNTER = 8

_LONG_LIST = pa.list_(LONG)
_BLOCK_LAYOUT = BatchSchema(
    doc_ids=_LONG_LIST,
    is_training=pa.list_(pa.bool_()),
    n_tokens=_LONG_LIST,
    words=BINARY,
    training_counts=BINARY,
    tokens=BINARY,
)
_WORD_RANGE_LAYOUT = BatchSchema(
    counter=LONG, words=BINARY, count=_LONG_LIST, size=_LONG_LIST
)
_ENCODED_LAYOUT = BatchSchema(
    block=LONG,
    doc_ids=_LONG_LIST,
    is_training=pa.list_(pa.bool_()),
    n_tokens=_LONG_LIST,
    n_known=_LONG_LIST,
    base_score=pa.list_(DOUBLE),
    ids=BINARY,
)


class WordFrequencies(NamedTuple):
    """Distinct word ``counts`` in descending order, and the number of words with each (``sizes``).

    A corpus of ``n`` tokens has fewer than ``sqrt(2 * n)`` distinct counts.
    """

    counts: np.ndarray
    sizes: np.ndarray

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return int(self.counts @ self.sizes)

    @property
    def ids(self) -> int:
        """The number of ids: one per distinct training token, plus the out-of-vocabulary id."""
        return int(self.sizes.sum()) + 1

    def count_of(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the number of occurrences of each id in the training texts."""
        return np.append(0, self.counts)[
            np.searchsorted(arrays.lengths_to_offsets(self.sizes), word_ids)
        ]

    def first_id(self, counts: np.ndarray) -> np.ndarray:
        """Return the smallest word id for each of the given counts."""
        return (
            arrays.lengths_to_offsets(self.sizes)[
                np.searchsorted(-self.counts, -counts)
            ]
            + 1
        )


@dataclass(frozen=True)
class Vocabulary:
    """A materialized ``table`` of the 64-bit word hashes and counts in each counter shard."""

    table: DataFrame
    counters: ShardedCounters
    frequencies: WordFrequencies


@dataclass(frozen=True)
class EncodedCorpus:
    """Materialized ``blocks`` of documents, with one row of packed word ``ids`` per block."""

    blocks: DataFrame
    vocabulary: Vocabulary

    def documents(self) -> DataFrame:
        """Return each document's ``block``, position (``place``), token counts and ``base_score``.

        The base score is the text's unigram log10 probability with additive smoothing of 0.1.
        """
        doc_stats = F.arrays_zip(
            "doc_ids", "is_training", "n_tokens", "n_known", "base_score"
        )
        exploded_df = self.blocks.select(
            "block", F.posexplode(doc_stats).alias("place", "facts")
        )
        return exploded_df.select("block", "place", "facts.*").withColumnRenamed(
            "doc_ids", "doc_id"
        )


def encode_corpus(
    docs: DataFrame,
    is_training: Column | bool = True,
    vocabulary: Vocabulary | None = None,
    block_bytes: int = 4 << 20,
) -> EncodedCorpus:
    """Encode each ``doc_id`` and ``text`` row as ids of ASCII-lowercased words plus an end token.

    A null or empty text is encoded as just the end token. Every row is treated as a document,
    regardless of its id. A text is never split across tasks, so several copies of it must fit in a
    task's memory. Other columns are ignored. Empty input produces an empty corpus, and scoring that
    corpus returns an empty DataFrame.

    Args:
        is_training: Selects the training rows; null is treated as false.
        vocabulary: The vocabulary of an existing model. By default, one is built from all training
            rows.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", block_bytes):
            yield _tokenize_block(batch)

    training_flag = F.coalesce(F.lit(is_training), F.lit(False))
    flagged_df = PassthroughColumns(
        docs.select(training_flag.alias("flag"), "*"), "doc_id", "text", "flag"
    ).rows
    blocks_df = map_batches(
        flagged_df.select("doc_id", "text", "flag"), tokenize_batches, _BLOCK_LAYOUT
    )
    blocks_df = blocks_df.withColumn("block", F.monotonically_increasing_id())
    blocks_df = materialize(blocks_df, arrays.PACKED_PARQUET_OPTIONS)
    vocabulary = vocabulary or _build_vocabulary(blocks_df)
    encoded_df = materialize(
        _encode_blocks(blocks_df, vocabulary), arrays.PACKED_PARQUET_OPTIONS
    )
    release_materialized(blocks_df)
    return EncodedCorpus(encoded_df, vocabulary)


def _tokenize_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row with the batch's sorted distinct word hashes and its tokens as their indices."""
    hashes, indices, lengths = split_words(batch["text"])
    hashes, indices = np.append(hashes, _END_TOKEN_HASH), np.insert(
        indices, np.cumsum(lengths), len(hashes)
    )
    order = np.argsort(hashes)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    tokens = ranks[indices]
    is_training = batch["flag"].to_numpy(zero_copy_only=False)
    counts = np.bincount(
        tokens[np.repeat(is_training, lengths + 1)], minlength=len(hashes)
    )
    packed = (
        arrays.pack(hashes[order], ascending=True),
        arrays.pack(counts),
        arrays.pack(tokens),
    )
    return _BLOCK_LAYOUT.of_rows(
        [(batch["doc_id"].to_pylist(), is_training, lengths + 1, *packed)]
    )


def _build_count_requests(blocks_df: DataFrame, counters: ShardedCounters) -> DataFrame:
    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            hashes = arrays.unpack(block["words"], np.uint64)
            yield counters.ask(
                block["block"], hashes, arrays.unpack(block["training_counts"])
            )

    return map_batches(
        blocks_df.select("block", "words", "training_counts"),
        build_requests,
        COUNT_REQUEST_LAYOUT,
    )


def _build_vocabulary(blocks_df: DataFrame) -> Vocabulary:
    parallelism = blocks_df.sparkSession.sparkContext.defaultParallelism
    counters = ShardedCounters(
        max(math.ceil(blocks_df.count() / _BLOCKS_PER_COUNTER), parallelism)
    )

    def count_words(requests: pa.Table) -> pa.RecordBatch:
        """Return a shard's words sorted by count, along with the run-length encoded counts."""
        keys, partial_counts = counters.read(requests)
        words, indices = arrays.factorize(keys)
        counts = np.bincount(indices, partial_counts[:, 0]).astype(np.int64)
        order = np.lexsort((words, counts))[np.count_nonzero(counts == 0) :]
        packed = arrays.pack(words[order])
        runs = np.unique(counts[order], return_counts=True)
        return _WORD_RANGE_LAYOUT.of_rows(
            [(requests["counter"][0].as_py(), packed, *runs)]
        )

    ranges_df = map_groups(
        _build_count_requests(blocks_df, counters),
        "counter",
        count_words,
        _WORD_RANGE_LAYOUT,
    )
    ranges_df = materialize(ranges_df, arrays.PACKED_PARQUET_OPTIONS)
    runs_df = ranges_df.select("counter", F.inline(F.arrays_zip("count", "size")))
    histogram = (
        runs_df.groupBy("count")
        .sum("size")
        .toArrow()
        .sort_by([("count", "descending")])
    )

    # Words with the same count are assigned ids in shard order.
    offset = F.sum("size").over(Window.partitionBy("count").orderBy("counter")) - F.col(
        "size"
    )
    offsets_df = runs_df.select(
        "counter", F.struct("count", offset.alias("earlier")).alias("run")
    )
    offsets_df = offsets_df.groupBy("counter").agg(
        F.sort_array(F.collect_list("run")).earlier.alias("skip")
    )
    vocab_df = materialize(
        ranges_df.join(offsets_df, "counter"), arrays.PACKED_PARQUET_OPTIONS
    )
    release_materialized(ranges_df)
    return Vocabulary(
        vocab_df,
        counters,
        WordFrequencies(*(column.to_numpy() for column in histogram)),
    )


def _encode_blocks(blocks_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    counters = vocabulary.counters
    frequencies = vocabulary.frequencies

    def lookup_ids(requests: pa.Table, vocab_shard: pa.Table) -> pa.RecordBatch:
        if not len(requests):
            return COUNT_RESPONSE_LAYOUT.of_rows([])
        keys, _ = counters.read(requests)
        if not len(vocab_shard):
            return counters.reply(requests, np.zeros(len(keys)))
        [row] = vocab_shard.to_pylist()
        starts = frequencies.first_id(np.array(row["count"])) + row["skip"]
        ids = np.append(arrays.concat_ranges(starts, np.array(row["size"])), 0)
        return counters.reply(
            requests, ids[arrays.IntHashIndex(arrays.unpack(row["words"]))(keys)]
        )

    def encode_block(block: pa.Table, responses: pa.Table) -> pa.RecordBatch:
        [row] = block.to_pylist()
        hashes = arrays.unpack(row["words"], np.uint64)
        tokens = arrays.unpack(row["tokens"])
        ids = counters.receive(responses, hashes)[:, 0].astype(np.int64)
        counts = frequencies.count_of(ids)
        starts = arrays.lengths_to_offsets(row["n_tokens"])[:-1]
        smoothed_total = frequencies.tokens + _BASELINE_PSEUDO_COUNT * frequencies.ids
        log_probs = np.log10((counts + _BASELINE_PSEUDO_COUNT) / smoothed_total)
        row["n_known"] = np.add.reduceat((counts > 0)[tokens], starts, dtype=np.int64)
        row["base_score"] = np.add.reduceat(log_probs[tokens], starts)
        row["ids"] = arrays.pack(ids[tokens])
        return _ENCODED_LAYOUT.of_rows(
            [[row[name] for name in _ENCODED_LAYOUT.arrow.names]]
        )

    requests_df = _build_count_requests(blocks_df, counters)
    responses_df = map_cogroups(
        requests_df, vocabulary.table, "counter", lookup_ids, COUNT_RESPONSE_LAYOUT
    )
    return map_cogroups(
        blocks_df.drop("training_counts"),
        responses_df,
        "block",
        encode_block,
        _ENCODED_LAYOUT,
    )
