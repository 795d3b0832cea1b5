"""Corpus-wide sums by hashed key, for key cardinalities on the order of the token count.

Each *block* of the corpus pre-aggregates its keys and sends one request row per hash range to the
*counter* (shard) that owns the range. The counter returns totals in request order, so keys are
shuffled only once, and even a hot key found in a third of all documents costs one entry per block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from metriclode.llm import arrays
from metriclode.llm.batches import BINARY, LONG, BatchSchema, map_groups

COUNT_REQUEST_LAYOUT = BatchSchema(
    counter=LONG, block=LONG, keys=BINARY, amounts=BINARY
)
COUNT_RESPONSE_LAYOUT = BatchSchema(counter=LONG, block=LONG, amounts=BINARY)


@dataclass(frozen=True)
class ShardedCounters:
    """A set of ``number`` counter shards that identify keys by their lowest ``key_bytes`` bytes."""

    number: int
    key_bytes: int = 8

    def ask(
        self, block: int, hashes: np.ndarray, amounts: np.ndarray
    ) -> pa.RecordBatch:
        """Build a block's requests. ``amounts`` holds one value, or one row of values, per hash."""
        order, shard_ids = self._route(hashes)
        starts, lengths = arrays.find_runs(shard_ids)
        return COUNT_REQUEST_LAYOUT.of_columns(
            shard_ids[starts],
            np.full(len(starts), block),
            arrays.to_blobs(hashes[order], lengths, self.key_bytes),
            _to_blobs(amounts[order], lengths),
        )

    def sum_up(self, requests_df: DataFrame) -> DataFrame:
        """Sum the amounts by key and return a response with the totals for each request."""

        def aggregate_shard(requests: pa.Table) -> pa.RecordBatch:
            keys, amounts = self.read(requests)
            _, key_indices = arrays.factorize(keys)
            totals = [
                np.bincount(key_indices, column)[key_indices] for column in amounts.T
            ]
            return self.reply(requests, np.column_stack(totals))

        return map_groups(
            requests_df, "counter", aggregate_shard, COUNT_RESPONSE_LAYOUT
        )

    def read(self, requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Decode one shard's requests into keys and one row of amounts per key."""
        keys, _ = arrays.from_blobs(requests["keys"], self.key_bytes)
        return keys, _from_blobs(requests["amounts"]).reshape(len(keys), -1)

    def reply(self, requests: pa.Table, amounts: np.ndarray) -> pa.RecordBatch:
        """Build one shard's responses. ``amounts`` must follow the key order of :meth:`read`."""
        lengths = (
            np.diff(arrays.bytes_and_offsets(requests["keys"])[1]) // self.key_bytes
        )
        routing_columns = (
            requests[name].combine_chunks() for name in ("counter", "block")
        )
        return COUNT_RESPONSE_LAYOUT.of_columns(
            *routing_columns, _to_blobs(amounts, lengths)
        )

    def receive(
        self, responses: pa.Table, hashes: np.ndarray, num_columns: int = 1
    ) -> np.ndarray:
        """Decode all responses for one block into one row per requested hash, in input order."""
        amounts = np.empty((len(hashes), num_columns))
        amounts_by_shard = _from_blobs(responses.sort_by("counter")["amounts"])
        amounts[self._route(hashes)[0]] = amounts_by_shard.reshape(amounts.shape)
        return amounts

    def _route(self, hashes: np.ndarray) -> tuple[np.ndarray | slice, np.ndarray]:
        shard_ids = arrays.hash_to_partition(hashes, self.number)
        is_sorted = (shard_ids[1:] >= shard_ids[:-1]).all()
        order = slice(None) if is_sorted else arrays.stable_argsort(shard_ids)
        return order, shard_ids[order]


def _to_blobs(amounts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    amounts = np.ascontiguousarray(amounts, np.float64)
    return arrays.to_binary_array(amounts, lengths * amounts[:1].nbytes)


def _from_blobs(blobs: pa.ChunkedArray) -> np.ndarray:
    return arrays.bytes_and_offsets(blobs)[0].view(np.float64)
