"""Encode the same texts with a byte-level BPE tokenizer (A) and a SentencePiece model (B)."""

from __future__ import annotations

from dataclasses import dataclass, field
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from metriclode.llm import arrays
from metriclode.llm.tokenizing import BatchTokenizer

_SPACE, _SPACE_MARK = 0x20, "▁"


@dataclass(frozen=True)
class TokenizerPair:
    """A serialized ``tokenizers`` definition and a SentencePiece model that adds a prefix space."""

    a_definition: str = field(repr=False)
    b_model: bytes = field(repr=False)

    @classmethod
    def read(cls, a_path: str | Path, b_path: str | Path) -> TokenizerPair:
        """Load both files into memory, so executors do not need access to the paths."""
        return cls(Path(a_path).read_text(encoding="utf-8"), Path(b_path).read_bytes())


class TokenBatch(NamedTuple):
    """The concatenated token ``ids`` of a batch of texts, and the token ``counts`` per text."""

    ids: np.ndarray
    counts: np.ndarray

    def of_texts(self, mask: np.ndarray) -> TokenBatch:
        """Keep the tokens of the texts selected by ``mask``; other texts get a count of zero."""
        return TokenBatch(self.ids[np.repeat(mask, self.counts)], self.counts * mask)


class PairEncoder:
    """Holds a worker's two tokenizers and their token-id-to-bytes lookup tables."""

    def __init__(self, pair: TokenizerPair) -> None:
        self._a = BatchTokenizer(pair.a_definition)
        self._b = _SentencePieceTokenizer(pair.b_model)
        self.token_bytes = self._a.token_bytes(), self._b.token_bytes()

    def encode(self, texts: pa.Array) -> tuple[TokenBatch, TokenBatch]:
        """Encode each text, prefixed with a space, with both tokenizers.

        Both encodings of a text are empty if it is null or empty, or if either fails to round-trip.
        """
        texts = texts.cast(pa.binary()).fill_null(b"")
        prefixed = pc.binary_join_element_wise(b" ", texts, b"")
        strings = _decode_utf8(prefixed)
        batches = [
            TokenBatch(*tokenizer.encode(strings)) for tokenizer in (self._a, self._b)
        ]
        is_lossless = pc.not_equal(texts, b"")
        for tokens, id_to_bytes in zip(batches, self.token_bytes):
            decoded = pc.binary_join(
                arrays.to_list_array(id_to_bytes.take(tokens.ids), tokens.counts), b""
            )
            is_lossless = pc.and_(is_lossless, pc.equal(decoded, prefixed))
        a, b = (
            tokens.of_texts(is_lossless.to_numpy(zero_copy_only=False))
            for tokens in batches
        )
        return a, b


def _decode_utf8(texts: pa.Array) -> pa.Array:
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in texts.to_pylist()])


class _SentencePieceTokenizer:
    """SentencePiece wrapper for texts that already include the prefix space the model would add.

    If the model preserves whitespace and no piece spans a word and the spaces after it, texts are
    split at those boundaries, so each distinct word is encoded only once per batch.
    """

    def __init__(self, model: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=model)
        self._pieces = [
            *map(self._model.id_to_piece, range(self._model.get_piece_size()))
        ]
        sample = "  a  b "
        preserves_spaces = self._model.normalize(sample) == f" {sample}".replace(
            " ", _SPACE_MARK
        )
        self._can_cut = preserves_spaces and not any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in self._pieces
        )

    def token_bytes(self) -> pa.Array:
        """Return the bytes of each token id. A ``<0xHH>`` byte piece maps to that single byte."""

        def piece_to_bytes(token_id: int, piece: str) -> bytes:
            if self._model.is_byte(token_id):
                return bytes.fromhex(piece[3:5])
            return piece.replace(_SPACE_MARK, " ").encode()

        return pa.array(
            [piece_to_bytes(*entry) for entry in enumerate(self._pieces)], pa.binary()
        )

    def encode(self, prefixed_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        data, offsets = arrays.bytes_and_offsets(prefixed_texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._can_cut:
            # Keep a trailing space with its word: SentencePiece adds no prefix to an empty string.
            is_boundary[1:-1] |= (
                (data[1:] == _SPACE) & (data[:-1] != _SPACE) & ~is_boundary[2:]
            )
        boundaries = np.flatnonzero(is_boundary)
        chunks = arrays.to_binary_array(data, np.diff(boundaries)).dictionary_encode()
        words = (
            pc.binary_slice(chunks.dictionary, 1, len(data))
            .cast(pa.string())
            .to_pylist()
        )
        encoded = pa.array(
            self._model.encode(words, num_threads=1), pa.list_(pa.uint32())
        )
        ids = encoded.take(chunks.indices)
        id_offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        return ids.flatten().to_numpy(), np.diff(id_offsets)
