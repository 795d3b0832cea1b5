"""TF-IDF vectors over word shingles, with document frequencies from the whole corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metriclode.llm import arrays
from metriclode.llm.batches import (
    BINARY,
    DOUBLE,
    LONG,
    BatchSchema,
    bounded_batches,
    map_batches,
    map_cogroups,
    map_groups,
)
from metriclode.llm.totals import COUNT_REQUEST_LAYOUT, ShardedCounters
from metriclode.llm.weighted_minhash import (
    compute_band_keys,
    consistent_weighted_samples,
)
from metriclode.llm.words import split_words

# Allows for rounding error when a sum of float32 weights should meet a threshold exactly.
ROUNDING_TOLERANCE = 1e-6

_WORD_BYTES = 4
# A counter shard's range implies the high bits of a hash. With 48 more bits and a million shingles
# per shard, a shingle's collision probability is about 1 in 300 million.
_SHINGLE_BYTES = 6
_MAX_SEEN_TEXTS = 500_000

_WORD_LIST_LAYOUT = BatchSchema(node=BINARY, words=BINARY)
_VECTOR_LAYOUT = BatchSchema(
    node=BINARY,
    mass=DOUBLE,
    size=LONG,
    shingles=BINARY,
    weights=BINARY,
    buckets=pa.list_(LONG),
)


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity and LSH settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum weighted Jaccard similarity for near duplicates.
        bands: Number of LSH bands. Each text is assigned to one bucket per band.
        band_samples: MinHash samples per band. With the defaults, the false negative rate for a
            pair at the threshold is 1 in 17,000.
        block_bytes: Bytes of text a task shingles at once, using about 60 times as much memory.
            Does not affect the result.
        tile_shingles: Approximate number of shingles a task compares at once. Does not affect the
            result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_samples: int = 6
    block_bytes: int = 1 << 20
    tile_shingles: int = 1 << 19


class _ShingleIndex(NamedTuple):
    """Inverted index of a block's shingles.

    ``hashes`` holds the sorted distinct shingles and ``texts`` their document frequencies in the
    block. Postings follow the same order, with the text index in ``owner`` and the term frequency
    in ``frequency``.
    """

    hashes: np.ndarray
    texts: np.ndarray
    owner: np.ndarray
    frequency: np.ndarray


def build_candidate_vectors(
    texts: DataFrame,
    distinct_texts: int,
    distinct_bytes: int,
    rules: NearDuplicateConfig,
) -> DataFrame:
    """Return the vector and LSH ``buckets`` of each distinct ``text`` that may be a near duplicate.

    ``node`` is a digest of the text. A shingle's weight is ``(1 + ln tf) * (1 + ln(n / df) / ln n)``,
    where ``n`` is the number of distinct texts plus one. This IDF is bounded between 1 and 2, so
    similarity within a large duplicate cluster does not drop merely because of the cluster's size.

    Shingles unique to one text cannot match. They count toward its total weight (``mass``) but are
    omitted from the vector. A text is dropped if they alone keep it from reaching the threshold.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(distinct_bytes / rules.block_bytes), parallelism)
    partitioned_df = (
        map_batches(texts, partial(_hash_text_words, rules=rules), _WORD_LIST_LAYOUT)
        .withColumn("block", F.pmod(F.xxhash64("node"), F.lit(num_blocks)))
        .repartition("block")
        .dropDuplicates(["block", "node"])
    )
    counters = ShardedCounters(max(num_blocks // 2, parallelism), _SHINGLE_BYTES)

    def build_count_requests(block: pa.Table) -> pa.RecordBatch:
        index = _build_shingle_index(block, rules.shingle_words)
        return counters.ask(block["block"][0].as_py(), index.hashes, index.texts)

    def vectorize_block(block: pa.Table, responses: pa.Table) -> pa.RecordBatch:
        index = _build_shingle_index(block, rules.shingle_words)
        doc_freqs = counters.receive(responses, index.hashes)[:, 0]
        return _build_block_vectors(
            block["node"].to_pylist(), index, doc_freqs, distinct_texts, rules
        )

    responses_df = counters.sum_up(
        map_groups(partitioned_df, "block", build_count_requests, COUNT_REQUEST_LAYOUT)
    )
    return map_cogroups(
        partitioned_df, responses_df, "block", vectorize_block, _VECTOR_LAYOUT
    )


def _hash_text_words(
    batches: Iterator[pa.RecordBatch], rules: NearDuplicateConfig
) -> Iterator[pa.RecordBatch]:
    """Hash each text's words, deduplicating per task so exact duplicates do not skew a block."""
    seen: set[bytes] = set()
    for batch in bounded_batches(batches, "text", rules.block_bytes):
        if len(seen) > _MAX_SEEN_TEXTS:
            seen.clear()
        unseen = {
            node: i
            for i, node in enumerate(batch["node"].to_pylist())
            if node not in seen
        }
        seen.update(unseen)
        batch = batch.take(pa.array(unseen.values(), LONG))
        words = split_words(batch["text"])
        blobs = arrays.to_blobs(words.hashes[words.index], words.lengths, _WORD_BYTES)
        yield _WORD_LIST_LAYOUT.of_columns(batch["node"], blobs)


def _hash_shingles(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ordered shingle hashes and per-text counts. Short texts are padded to one shingle."""
    words, lengths = arrays.from_blobs(block["words"], _WORD_BYTES)
    offsets = arrays.lengths_to_offsets(np.maximum(lengths, width))
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[arrays.concat_ranges(offsets[:-1], lengths)] = words + 1
    window_hashes = np.zeros(offsets[-1], np.uint64)
    for position, multiplier in enumerate(
        arrays.mix64(np.arange(1, width + 1)) | np.uint64(1)
    ):
        window_hashes += padded[position : position + len(window_hashes)] * multiplier
    counts = np.diff(offsets) - width + 1
    return (
        arrays.mix64(window_hashes[arrays.concat_ranges(offsets[:-1], counts)]),
        counts,
    )


def _build_shingle_index(block: pa.Table, width: int) -> _ShingleIndex:
    hashes, counts = _hash_shingles(block, width)
    order = arrays.stable_argsort(hashes)
    hashes = hashes[order]
    text_indices = np.repeat(np.arange(len(counts), dtype=np.int32), counts)[order]
    posting_starts, term_freqs = arrays.find_runs(hashes, text_indices)
    hashes = hashes[posting_starts]
    shingle_starts, doc_freqs = arrays.find_runs(hashes)
    return _ShingleIndex(
        hashes[shingle_starts], doc_freqs, text_indices[posting_starts], term_freqs
    )


def _build_block_vectors(
    nodes: list[bytes],
    index: _ShingleIndex,
    doc_freqs: np.ndarray,
    num_texts: int,
    rules: NearDuplicateConfig,
) -> pa.RecordBatch:
    """Build a block's candidate vectors from the corpus-wide ``doc_freqs`` of its shingles."""
    idf = 2 - np.log(doc_freqs) / math.log(num_texts + 1)
    weights = ((1 + np.log(index.frequency)) * np.repeat(idf, index.texts)).astype(
        np.float32
    )
    is_shared = np.repeat(doc_freqs > 1, index.texts)
    total_weight = np.bincount(index.owner, weights)
    unique_weight = np.bincount(index.owner, weights * ~is_shared)
    can_match = (
        total_weight - unique_weight
        >= (rules.threshold - ROUNDING_TOLERANCE) * total_weight
    )

    selected = np.flatnonzero(is_shared & can_match[index.owner])
    selected = selected[arrays.stable_argsort(index.owner[selected])]
    hashes = np.repeat(index.hashes, index.texts)
    rows = []
    for start, size in zip(*arrays.find_runs(index.owner[selected])):
        postings = selected[start : start + size]
        text_idx = index.owner[postings[0]]
        shingles = hashes[postings]
        text_weights = weights[postings]
        buckets = _buckets(
            nodes[text_idx], shingles, text_weights, unique_weight[text_idx], rules
        )
        rows.append(
            (
                nodes[text_idx],
                total_weight[text_idx],
                size,
                shingles.tobytes(),
                text_weights.tobytes(),
                buckets,
            )
        )
    return _VECTOR_LAYOUT.of_rows(rows)


def _buckets(
    node: bytes,
    shingles: np.ndarray,
    weights: np.ndarray,
    unique_weight: float,
    rules: NearDuplicateConfig,
) -> np.ndarray:
    """Compute LSH bucket keys. Unique shingles never match, so they are sampled as one feature."""
    if unique_weight:
        shingles = np.append(shingles, np.frombuffer(node, np.uint64, 1))
        weights = np.append(weights, unique_weight)
    samples = consistent_weighted_samples(
        shingles, weights, rules.bands * rules.band_samples
    )
    return compute_band_keys(samples, rules.bands)
