"""Linear-time byte-level BPE, using longest-match tokenization with backtracking.

A token sequence is the BPE encoding of a text if and only if all adjacent tokens are compatible:
running the merges on their bytes alone reproduces those two tokens. The encoder therefore never
runs merges on a full text. It picks the longest matching token that is compatible with the previous
one, and backtracks if there is none. Every prefix has a unique encoding, so no position is entered
twice.
"""

from __future__ import annotations

import base64
import math
from array import array
from collections.abc import Sequence
from dataclasses import dataclass, field
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from metriclode.llm.arrays import to_list_array, list_lengths
from metriclode.llm.batches import BoundedCache, map_column, worker_tool

# The pre-tokenization pattern published with the GPT-2 vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Divisors of the word cache budget that give the pair cache capacity and the batch size in bytes.
_MEMO_BYTES_PER_PAIR = 168
_MEMO_BYTES_PER_TEXT_BYTE = 48


@dataclass(frozen=True)
class Vocabulary:
    """A BPE rank file (one Base64 token and its rank per line) and a pre-tokenization pattern.

    ``memo_bytes`` is each worker's memory budget for caching encoded words. It only affects speed.
    """

    rank_lines: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN
    memo_bytes: int = 96 << 20

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a ``.tiktoken`` file. Executors do not need access to it."""
        return cls(Path(path).read_bytes(), pattern)


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep_text: bool = True,
    decode: bool = False,
) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, without truncation or special tokens.

    Rows are encoded independently, without a shuffle. A null or empty text produces no tokens. A
    task needs enough memory for several copies of its longest text. Other columns pass through
    unless an output column has the same name. An empty input produces an empty result.

    Args:
        decode: Also add the ``decoded`` bytes, as :func:`decode_tokens` would, in the same pass.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array) -> Sequence[pa.Array]:
        # Data mixtures repeat documents in adjacent rows, so encode each distinct text only once.
        codec = worker_tool(Codec, broadcast_vocab.value)
        deduped = texts.dictionary_encode("encode")
        ids = codec.encode(deduped.dictionary).take(deduped.indices)
        return (ids, codec.decode(ids)) if decode else (ids,)

    result_ddl = (
        "token_ids array<int>, decoded binary" if decode else "token_ids array<int>"
    )
    batch_bytes = vocabulary.memo_bytes // _MEMO_BYTES_PER_TEXT_BYTE
    return map_column(docs, "text", encode_batch, result_ddl, keep_text, batch_bytes)


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    A null list decodes to empty bytes. A list containing a null or an unknown id decodes to null.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batch(ids: pa.Array) -> Sequence[pa.Array]:
        return [worker_tool(Codec, broadcast_vocab.value).decode(ids)]

    return map_column(df, "token_ids", decode_batch, "decoded binary")


class Codec:
    """A per-worker BPE encoder and decoder. The automaton matches bytes as Latin-1 characters."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        fields = vocabulary.rank_lines.split()
        tokens = dict(zip(map(int, fields[1::2]), map(base64.b64decode, fields[::2])))
        self._ranks = {token.decode("latin-1"): rank for rank, token in tokens.items()}
        if any(chr(byte) not in self._ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self._none = max(tokens) + 1
        ids = range(self._none + 1)
        self._bytes = pa.array([tokens.get(rank) for rank in ids], pa.binary())
        self._tokens = [tokens.get(rank, b"").decode("latin-1") for rank in ids]
        self._lengths = [len(token) for token in self._tokens]
        self._shorter = [self._longest_proper_prefix(token) for token in self._tokens]

        self._automaton = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._automaton.add_word(token, rank)
        self._automaton.make_automaton()
        self._split = regex.compile(vocabulary.pattern).findall
        cache_bytes = vocabulary.memo_bytes
        self._pairs = BoundedCache(
            self._is_compatible, cache_bytes // _MEMO_BYTES_PER_PAIR
        )
        self._pieces = BoundedCache(
            self._backtrack, cache_bytes, lambda piece: 140 + 4 * len(piece)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        encoded = [
            b"".join(
                map(self._pieces.__getitem__, self._split(text or "", concurrent=False))
            )
            for text in texts.to_pylist()
        ]
        ids = np.frombuffer(b"".join(encoded), np.int32)
        return to_list_array(
            ids, [len(id_bytes) // ids.itemsize for id_bytes in encoded]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten().fill_null(self._none).to_numpy()
        safe_ids = np.where((ids >= 0) & (ids < self._none), ids, self._none)
        return pc.binary_join(
            to_list_array(self._bytes.take(safe_ids), list_lengths(id_lists)), b""
        )

    def _backtrack(self, piece: str) -> bytes:
        """Encode one match of the split pattern, returning its ids as packed 32-bit integers."""
        data = piece.encode().decode("latin-1")
        if data in self._ranks:
            return array("i", [self._ranks[data]]).tobytes()
        lengths = self._lengths
        prefix_ids = self._shorter
        compatible = self._pairs
        sentinel = self._none
        size, stride = len(data), sentinel + 1
        longest_match = [sentinel] * (size + 1)
        for end_index, token in self._automaton.iter(data):
            longest_match[end_index + 1 - lengths[token]] = token

        stack = [sentinel]
        position = 0
        token = longest_match[0]
        while position < size:
            if token == sentinel:
                rejected_token = stack.pop()
                position -= lengths[rejected_token]
                token = prefix_ids[rejected_token]
            elif compatible[stack[-1] * stride + token]:
                stack.append(token)
                position += lengths[token]
                token = longest_match[position]
            else:
                token = prefix_ids[token]
        return array("i", stack[1:]).tobytes()

    def _is_compatible(self, pair: int) -> bool:
        """Check that BPE merges reproduce a token pair, or a lone first token, from its bytes."""
        expected = [
            self._tokens[rank]
            for rank in divmod(pair, self._none + 1)
            if rank != self._none
        ]
        parts = list("".join(expected))
        get_rank = self._ranks.get
        ranks = [
            get_rank(left + right, math.inf) for left, right in zip(parts, parts[1:])
        ]
        while (min_rank := min(ranks, default=math.inf)) < math.inf:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], math.inf)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], math.inf)
        return parts == expected

    def _longest_proper_prefix(self, token: str) -> int:
        prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
        return next((self._ranks[p] for p in prefixes if p in self._ranks), self._none)
