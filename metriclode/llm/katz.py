"""Text scoring with an unpruned Katz backoff n-gram model.

The model is a partitioned table of shards. N-grams are sharded by their second-to-last word, which
colocates each with the shorter n-grams it backs off to, so one shard lookup scores a token. To
limit skew, the n-grams following a frequent word are split across several shards by their last
word. Only these *split* contexts require shards to exchange sums (fitting) and weights (scoring).

Shards are processed in a few sequential *waves*, so only a subset is being shuffled at any time.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metriclode.llm import arrays, ngram_tables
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
from metriclode.llm.ngram_tables import ShardEvaluator, NgramLevel, Smoothing
from metriclode.llm.totals import COUNT_REQUEST_LAYOUT, ShardedCounters
from metriclode.llm.word_ids import EncodedCorpus, WordFrequencies, Vocabulary
from metriclode.sources.files import write_parquet
from metriclode.sources.filesystem import join_path
from metriclode.sources.workspace import materialize, release_materialized

_TAG_BYTES = 4
_SPLITS_PER_SHARD = 2
_MAX_HEAVY_SHARDS = 10_000
_REQUEST_BATCH_BYTES = 1 << 20
# Sender ids for split-context rows. Within a counter, weight offers sort before lookup requests.
_OFFER, _REQUEST = 0, 1

# Packed n-grams routed to one shard. Tags hold either counts or document indices within a block.
_NGRAM_LAYOUT = BatchSchema(shard=LONG, block=LONG, grams=BINARY, tags=BINARY)
_SHARD_LAYOUT = BatchSchema(
    shard=LONG, tokens=LONG, counts_of_counts=pa.list_(LONG), levels=pa.list_(BINARY)
)
_SCORE_LAYOUT = BatchSchema(block=LONG, place=LONG, score=DOUBLE)


@dataclass(frozen=True)
class NgramPartitioner:
    """Assigns each n-gram to a wave, and to one of its ``shards``, by the second-to-last word.

    A word that occurs more than ``piece_tokens`` times is split across consecutive shards.
    """

    order: int
    shards: int
    piece_tokens: int
    waves: int

    def wave_of(self, prev_ids: np.ndarray) -> np.ndarray:
        """Return the wave of the n-grams after each word. NumPy vectorizes ``//`` but not ``%``."""
        return prev_ids - prev_ids // self.waves * self.waves

    def pieces(self, frequencies: WordFrequencies, ids: np.ndarray) -> np.ndarray:
        """Return the number of shards that the n-grams after each word are split across."""
        num_frequent = frequencies.sizes[frequencies.counts > self.piece_tokens].sum()
        split_counts = -(
            -frequencies.count_of(np.arange(num_frequent + 1)) // self.piece_tokens
        )
        # No stored n-grams follow an unknown word, so any shard can score the next token.
        split_counts[0] = self.shards
        return np.append(split_counts, 1).take(ids, mode="clip")

    def shard_of(
        self, frequencies: WordFrequencies, prev_ids: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return the shard, within its wave, of each n-gram ending in ``prev_ids`` and ``ids``."""
        salt = ids % self.pieces(frequencies, prev_ids)
        return (
            arrays.hash_to_partition(arrays.mix64(prev_ids), self.shards) + salt
        ) % self.shards

    def is_split(
        self, frequencies: WordFrequencies, prev_ids: np.ndarray
    ) -> np.ndarray:
        """Return whether the contexts ending in each word can span multiple shards."""
        return (prev_ids > 0) & (self.pieces(frequencies, prev_ids) > 1)

    @property
    def counters(self) -> ShardedCounters:
        """The sharded counters that aggregate a wave's split contexts across shards."""
        return ShardedCounters(self.shards)


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model. ``tables`` holds the materialized shards of each wave."""

    tables: Sequence[DataFrame]
    sharding: NgramPartitioner
    vocabulary: Vocabulary
    losses: Sequence[Sequence[float]]

    def save(self, folder: str) -> None:
        """Write the model to ``folder`` for use by later applications, overwriting any existing one."""
        for wave, table in enumerate(self.tables):
            path = join_path(folder, "shards", f"wave={wave}")
            write_parquet(table, path, options=arrays.PACKED_PARQUET_OPTIONS)
        vocab = self.vocabulary
        write_parquet(
            vocab.table,
            join_path(folder, "words"),
            options=arrays.PACKED_PARQUET_OPTIONS,
        )
        settings = {
            "sharding": asdict(self.sharding),
            "counters": asdict(vocab.counters),
            "frequencies": [column.tolist() for column in vocab.frequencies],
            "losses": self.losses,
        }
        settings_df = vocab.table.sparkSession.range(1).select(
            F.lit(json.dumps(settings)).alias("json")
        )
        write_parquet(settings_df, join_path(folder, "settings"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KatzModel:
        """Load a model written by :meth:`save`."""
        settings = json.loads(
            spark.read.parquet(join_path(folder, "settings")).first()[0]
        )
        partitioner = NgramPartitioner(**settings["sharding"])
        vocabulary = Vocabulary(
            spark.read.parquet(join_path(folder, "words")),
            ShardedCounters(**settings["counters"]),
            WordFrequencies(
                *(np.array(column, np.int64) for column in settings["frequencies"])
            ),
        )
        paths = (
            join_path(folder, "shards", f"wave={wave}")
            for wave in range(partitioner.waves)
        )
        return cls(
            [*map(spark.read.parquet, paths)],
            partitioner,
            vocabulary,
            settings["losses"],
        )


def fit_katz(
    corpus: EncodedCorpus, order: int = 3, shard_tokens: int = 600_000, waves: int = 3
) -> KatzModel:
    """Count the training n-grams, discount the counts, and compute each context's backoff weight.

    Good-Turing discounting applies to counts up to 5, separately for each n-gram order. Each
    context's probabilities, over all known words and the single unknown word, sum to 1 within the
    precision of its 32-bit weight. The history before a text's first word is padded with end tokens.

    Args:
        order: Maximum n-gram length in words, at least 2.
        shard_tokens: Target number of training tokens per shard. Does not affect scores.
        waves: Number of waves. More use less disk space but take longer. Does not affect scores.
    """
    if order < 2:
        raise ValueError("a backoff model needs an order of at least 2")
    frequencies = corpus.vocabulary.frequencies
    parallelism = corpus.blocks.sparkSession.sparkContext.defaultParallelism
    num_shards = max(math.ceil(frequencies.tokens / waves / shard_tokens), parallelism)
    partitioner = NgramPartitioner(
        order, num_shards, math.ceil(shard_tokens / _SPLITS_PER_SHARD), waves
    )

    wave_counts = [
        _count_wave_ngrams(corpus, partitioner, wave) for wave in range(waves)
    ]
    smoothing = Smoothing(
        frequencies, _compute_discounts(wave_counts, frequencies, order)
    )
    tables = []
    for counts_df in wave_counts:
        tables.append(_compute_wave_backoff_weights(counts_df, partitioner, smoothing))
        release_materialized(counts_df)
    return KatzModel(tables, partitioner, corpus.vocabulary, smoothing.losses)


def score_corpus(corpus: EncodedCorpus, model: KatzModel) -> DataFrame:
    """Compute each document's ``score``: the log10 probability of its tokens and the end token.

    The other columns are ``doc_id``, ``is_training``, ``n_tokens``, ``n_known`` and ``base_score``.
    Returns one row per encoded row, including null ids and duplicate rows. A model fitted without
    training texts contains only the unknown word and scores every text as 0.

    Raises:
        ValueError: If the corpus was not encoded with the model's vocabulary.
    """
    if corpus.vocabulary is not model.vocabulary:
        raise ValueError("encode the corpus with the model's vocabulary")
    documents = corpus.documents()
    total_tokens = documents.agg(F.sum("n_tokens")).first()[0] or 0
    wave_scores = [
        _score_wave(corpus, model, wave, total_tokens)
        for wave in range(model.sharding.waves)
    ]
    join_keys = ["block", "place"]
    scores_df = (
        reduce(DataFrame.union, wave_scores)
        .groupBy(*join_keys)
        .agg(F.sum("score").alias("score"))
    )
    return documents.join(scores_df, join_keys).drop(*join_keys)


def _get_id_byte_width(frequencies: WordFrequencies) -> int:
    return (frequencies.ids.bit_length() + 7) // 8


def _route_ngrams(
    corpus: EncodedCorpus, partitioner: NgramPartitioner, wave: int, count: bool
) -> DataFrame:
    """Pack a wave's n-grams by shard: training n-gram counts if ``count``, else all occurrences."""
    frequencies = corpus.vocabulary.frequencies

    def route_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            ids = arrays.unpack(block["ids"])
            lengths = np.array(block["n_tokens"])
            mask = np.roll(partitioner.wave_of(ids) == wave, 1)
            if count:
                mask &= np.repeat(block["is_training"], lengths)
            ngrams = _extract_ngrams_at(ids, np.flatnonzero(mask), partitioner.order)
            shard = partitioner.shard_of(frequencies, ngrams[0], ngrams[-1])
            if count:
                (shard, *ngrams), tags = ngram_tables.sum_counts_by_key(
                    [shard, *ngrams]
                )
            else:
                doc_indices = np.repeat(np.arange(len(lengths)), lengths).compress(mask)
                sort_order = arrays.stable_argsort(shard)
                shard, *ngrams, tags = (
                    column[sort_order] for column in (shard, *ngrams, doc_indices)
                )
            starts, sizes = arrays.find_runs(shard)
            word_ids = np.column_stack(ngrams).ravel()
            yield _NGRAM_LAYOUT.of_columns(
                shard[starts],
                np.full(len(starts), block["block"]),
                arrays.to_blobs(
                    word_ids, sizes * partitioner.order, _get_id_byte_width(frequencies)
                ),
                arrays.to_blobs(tags, sizes, _TAG_BYTES),
            )

    blocks_df = corpus.blocks.select("block", "is_training", "n_tokens", "ids")
    return map_batches(blocks_df, route_blocks, _NGRAM_LAYOUT)


def _extract_ngrams_at(
    ids: np.ndarray, positions: np.ndarray, order: int
) -> list[np.ndarray]:
    """Return the history of the tokens at ``positions``, most recent word first, then the tokens.

    Every text ends with the end token, so it also precedes the next text; the block's first text
    wraps around to the last one. Once a history reaches the end token, it is padded with it.
    """
    end_id, history = ids[-1], [ids[positions - 1]]
    for distance in range(2, order):
        older_ids = ids.take(positions - distance, mode="wrap")
        history.append(np.where(history[-1] == end_id, end_id, older_ids))
    return [*history, ids[positions]]


def _decode_ngram_rows(
    rows: pa.Table | pa.RecordBatch,
    partitioner: NgramPartitioner,
    frequencies: WordFrequencies,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode rows from :func:`_route_ngrams` into n-grams, tags and the n-gram count per row."""
    word_ids, _ = arrays.from_blobs(rows["grams"], _get_id_byte_width(frequencies))
    return word_ids.reshape(-1, partitioner.order).T.copy(), *arrays.from_blobs(
        rows["tags"], _TAG_BYTES
    )


def _count_wave_ngrams(
    corpus: EncodedCorpus, partitioner: NgramPartitioner, wave: int
) -> DataFrame:
    frequencies = corpus.vocabulary.frequencies

    def build_shard(rows: pa.Table) -> pa.RecordBatch:
        ngrams, counts, _ = _decode_ngram_rows(rows, partitioner, frequencies)
        levels = ngram_tables.build_levels(ngrams, counts)
        counts_of_counts = np.concatenate(
            [ngram_tables.counts_of_counts(level.count) for level in levels]
        )
        shard = (
            rows["shard"][0].as_py(),
            counts.sum(),
            counts_of_counts,
            ngram_tables.pack_levels(levels),
        )
        return _SHARD_LAYOUT.of_rows([shard])

    ngrams_df = _route_ngrams(corpus, partitioner, wave, count=True)
    return materialize(
        map_groups(ngrams_df, "shard", build_shard, _SHARD_LAYOUT),
        arrays.PACKED_PARQUET_OPTIONS,
    )


def _compute_discounts(
    wave_counts: Sequence[DataFrame], frequencies: WordFrequencies, order: int
) -> list[list]:
    counts_of_counts = np.zeros((order, ngram_tables.RELIABLE_COUNT + 1), np.int64)
    counts_of_counts[0] = ngram_tables.counts_of_counts(*frequencies)
    exploded_df = reduce(DataFrame.union, wave_counts).select(
        F.posexplode("counts_of_counts")
    )
    for index, total in exploded_df.groupBy("pos").sum("col").collect():
        counts_of_counts[1:].flat[index] = total
    return [ngram_tables.compute_good_turing_discounts(row) for row in counts_of_counts]


def _extend_context_hash(
    parent_hashes: np.ndarray | int, older_ids: np.ndarray
) -> np.ndarray:
    return arrays.mix64(parent_hashes + older_ids.astype(np.uint64))


def _get_split_contexts(
    levels: Sequence[NgramLevel],
    partitioner: NgramPartitioner,
    frequencies: WordFrequencies,
) -> tuple[list[NgramLevel], np.ndarray]:
    """Return a shard's split contexts and their hashes. They sort first, as frequent words do."""
    num_split = np.count_nonzero(partitioner.is_split(frequencies, levels[0].older))
    split_levels = ngram_tables.take_first_contexts(levels, num_split)
    hashes = [_extend_context_hash(0, split_levels[0].older)]
    for level in split_levels[1:]:
        hashes.append(_extend_context_hash(hashes[-1][level.parent], level.older))
    return split_levels, np.concatenate(hashes)


def _compute_wave_backoff_weights(
    counts_df: DataFrame, partitioner: NgramPartitioner, smoothing: Smoothing
) -> DataFrame:
    counters = partitioner.counters

    def emit_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in iter_rows(batches):
            levels = ngram_tables.unpack_levels(shard["levels"])
            split_levels, hashes = _get_split_contexts(
                levels, partitioner, smoothing.frequencies
            )
            sums = np.concatenate(smoothing.context_sums(split_levels))
            yield counters.ask(shard["shard"], hashes, sums)

    def add_backoff_weights(
        shard_rows: pa.Table, responses: pa.Table
    ) -> pa.RecordBatch:
        [shard] = shard_rows.to_pylist()
        levels = ngram_tables.unpack_levels(shard["levels"])
        split_levels, hashes = _get_split_contexts(
            levels, partitioner, smoothing.frequencies
        )
        sums = smoothing.context_sums(levels)
        totals = counters.receive(responses, hashes, 3)
        for local_sums, global_sums in zip(
            sums, np.split(totals, np.cumsum([len(s.older) for s in split_levels]))
        ):
            local_sums[: len(global_sums)] = global_sums
        weighted_levels = ngram_tables.with_backoff_weights(levels, sums)
        shard["levels"] = ngram_tables.repack_weights(shard["levels"], weighted_levels)
        return _SHARD_LAYOUT.of_rows([shard.values()])

    totals_df = counters.sum_up(
        map_batches(counts_df, emit_partial_sums, COUNT_REQUEST_LAYOUT)
    )
    totals_df = totals_df.withColumnRenamed("block", "shard")
    return materialize(
        map_cogroups(counts_df, totals_df, "shard", add_backoff_weights, _SHARD_LAYOUT),
        arrays.PACKED_PARQUET_OPTIONS,
    )


def _score_wave(
    corpus: EncodedCorpus, model: KatzModel, wave: int, total_tokens: int
) -> DataFrame:
    """Score one wave. Tasks load a shard and stream its requests, which need not fit in memory.

    Each task emits two kinds of packed rows: partial scores for one block, and lookups addressed to
    a ``counter`` for split contexts whose backoff weight can only be in another shard.
    """
    partitioner = model.sharding
    frequencies = model.vocabulary.frequencies
    smoothing = Smoothing(frequencies, model.losses)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_batches in _group_batches_by_key(batches, "shard", "tags"):
            evaluator = None
            for batch in shard_batches:
                evaluator = evaluator or ShardEvaluator(
                    ngram_tables.unpack_levels(batch["levels"][0].as_py() or []),
                    smoothing,
                )
                requests = batch.slice(batch["block"].null_count)
                yield from _evaluate_requests(
                    requests, evaluator, partitioner, frequencies
                )

    def sum_block_scores(rows: pa.Table) -> pa.RecordBatch:
        doc_indices, _ = arrays.from_blobs(rows["keys"], _TAG_BYTES)
        sums = np.bincount(
            doc_indices, arrays.bytes_and_offsets(rows["amounts"])[0].view(np.float64)
        )
        return _SCORE_LAYOUT.of_columns(
            pa.repeat(rows["block"][0], len(sums)), range(len(sums)), sums
        )

    shards_df = model.tables[wave]
    requests_df = _route_ngrams(corpus, partitioner, wave, count=False)
    combined_df = _union_with_shard_replicas(
        shards_df, requests_df, partitioner, frequencies.tokens, total_tokens
    )
    sorted_df = combined_df.repartition("shard", "copy").sortWithinPartitions(
        "shard", "block"
    )
    results_df = materialize(
        map_batches(sorted_df, score_partition, COUNT_REQUEST_LAYOUT),
        arrays.PACKED_PARQUET_OPTIONS,
    )
    backoff_df = _fetch_backoff_weights(
        results_df.dropna(subset="counter"), shards_df, partitioner, frequencies
    )
    partial_scores_df = results_df.filter(F.isnull("counter")).union(backoff_df)
    scores_df = materialize(
        map_groups(partial_scores_df, "block", sum_block_scores, _SCORE_LAYOUT)
    )
    release_materialized(results_df)
    return scores_df


def _group_batches_by_key(
    batches: Iterator[pa.RecordBatch], key: str, size_column: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group a sorted partition by ``key``, yielding each group as batches of bounded size."""
    chunks = (
        chunk
        for batch in bounded_batches(batches, size_column, _REQUEST_BATCH_BYTES)
        for chunk in map(batch.slice, *arrays.find_runs(batch[key].to_numpy()))
    )
    return (group for _, group in groupby(chunks, lambda chunk: chunk[key][0].as_py()))


def _aggregate_partial_scores(
    blocks: np.ndarray, doc_indices: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    """Sum consecutive scores per document and pack them into one row per run of a block."""
    doc_starts, _ = arrays.find_runs(blocks, doc_indices)
    starts, sizes = arrays.find_runs(blocks[doc_starts])
    sums = np.add.reduceat(scores, doc_starts)
    return COUNT_REQUEST_LAYOUT.of_columns(
        pa.nulls(len(starts), LONG),
        blocks[doc_starts[starts]],
        arrays.to_blobs(doc_indices[doc_starts], sizes, _TAG_BYTES),
        arrays.to_binary_array(sums, sizes * sums.itemsize),
    )


def _evaluate_requests(
    requests: pa.RecordBatch,
    evaluator: ShardEvaluator,
    partitioner: NgramPartitioner,
    frequencies: WordFrequencies,
) -> Iterator[pa.RecordBatch]:
    ngrams, doc_indices, sizes = _decode_ngram_rows(requests, partitioner, frequencies)
    blocks = np.repeat(requests["block"].to_numpy(), sizes)
    sort_order = arrays.stable_argsort(*ngrams[:-1])
    ngrams = ngrams.take(sort_order, axis=1)
    scores = np.empty(len(sort_order))
    contexts = evaluator.find_contexts(ngrams[:-1])
    scores[sort_order] = evaluator.log_probability(contexts, ngrams[-1])
    yield _aggregate_partial_scores(blocks, doc_indices, scores)

    unresolved = np.flatnonzero(
        (contexts[-1] < 0) & partitioner.is_split(frequencies, ngrams[0])
    )
    hashes = 0
    doc_keys = np.column_stack(
        [blocks[sort_order[unresolved]], doc_indices[sort_order[unresolved]]]
    )
    for older_ids, context in zip(ngrams[:-1, unresolved], contexts[1:, unresolved]):
        hashes = _extend_context_hash(hashes, older_ids)
        yield partitioner.counters.ask(
            _REQUEST, hashes[context < 0], doc_keys[context < 0]
        )


def _fetch_backoff_weights(
    lookups_df: DataFrame,
    shards_df: DataFrame,
    partitioner: NgramPartitioner,
    frequencies: WordFrequencies,
) -> DataFrame:
    """Return the partial scores contributed by split-context backoff weights in other shards."""
    counters = partitioner.counters

    def emit_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_rows(batches):
            levels = ngram_tables.unpack_levels(shard["levels"])
            split_levels, hashes = _get_split_contexts(levels, partitioner, frequencies)
            yield counters.ask(
                _OFFER,
                hashes,
                np.concatenate([level.backoff for level in split_levels]),
            )

    def resolve_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counter_batches in _group_batches_by_key(batches, "counter", "keys"):
            weight_batches, lookup_log_weight = [], None
            for batch in counter_batches:
                if num_weight_rows := np.count_nonzero(
                    batch["block"].to_numpy() == _OFFER
                ):
                    weight_batches.append(batch[:num_weight_rows])
                if weight_batches and num_weight_rows < len(batch):
                    if lookup_log_weight is None:
                        lookup_log_weight = _build_log_weight_lookup(
                            *counters.read(pa.concat_batches(weight_batches))
                        )
                    hashes, doc_keys = counters.read(batch[num_weight_rows:])
                    key_columns = doc_keys.astype(np.int64).T
                    key_columns, sums = ngram_tables.sum_counts_by_key(
                        key_columns, lookup_log_weight(hashes)
                    )
                    yield _aggregate_partial_scores(*key_columns, sums)

    combined_df = (
        map_batches(shards_df, emit_weights, COUNT_REQUEST_LAYOUT)
        .union(lookups_df)
        .repartition("counter")
    )
    return map_batches(
        combined_df.sortWithinPartitions("counter", "block"),
        resolve_lookups,
        COUNT_REQUEST_LAYOUT,
    )


def _build_log_weight_lookup(
    hashes: np.ndarray, weights: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a lookup from context hash to log10 weight that returns 0 for unknown contexts."""
    unique_hashes, codes = arrays.factorize(hashes)
    hash_index = arrays.IntHashIndex(unique_hashes)
    log_weights = np.zeros(len(unique_hashes) + 1)
    log_weights[codes] = np.log10(weights[:, 0])
    return lambda context_hashes: log_weights[hash_index(context_hashes)]


def _union_with_shard_replicas(
    shards_df: DataFrame,
    requests_df: DataFrame,
    partitioner: NgramPartitioner,
    train_tokens: int,
    scored_tokens: int,
) -> DataFrame:
    """Union replicated shards with their requests, salted by the replica index ``copy``.

    All shards are replicated when the scored corpus is much larger than the training corpus. Heavy
    shards, which hold a very frequent n-gram, get more replicas; the threshold caps them at 10,000.
    """
    avg_shard_tokens = max(train_tokens / partitioner.shards, 1)
    tokens_per_replica = (
        2
        * _SPLITS_PER_SHARD
        * partitioner.piece_tokens
        * max(train_tokens, 1)
        / max(scored_tokens, 1)
    )
    heavy_df = shards_df.filter(
        F.col("tokens") > max(2 * avg_shard_tokens, train_tokens / _MAX_HEAVY_SHARDS)
    )
    heavy_df = F.broadcast(heavy_df.select("shard", "tokens"))
    num_replicas = F.ceil(
        F.coalesce("tokens", F.lit(avg_shard_tokens)) / tokens_per_replica
    )
    levels_df = shards_df.select("shard", "levels").join(heavy_df, "shard", "left")
    requests_df = requests_df.join(heavy_df, "shard", "left")
    return (
        levels_df.withColumn("copy", F.explode(F.sequence(F.lit(0), num_replicas - 1)))
        .unionByName(
            requests_df.withColumn("copy", F.pmod(F.xxhash64("block"), num_replicas)),
            True,
        )
        .drop("tokens")
    )
