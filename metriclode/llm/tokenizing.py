"""Batch tokenization with the ``tokenizers`` library, caching the token ids of distinct words."""

from __future__ import annotations

import codecs
import json
from array import array
from itertools import accumulate
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from metriclode.llm import arrays
from metriclode.llm.columns import ASCII_WHITESPACE

_MEMO_BYTES, _BYTES_PER_ENTRY = 160 << 20, 110
_LATIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

_OTHER, _SPACE, _BREAK, _SOLID, _ALPHANUMERIC, _PUNCTUATION = range(6)


def _classify_byte(byte: int) -> int:
    if chr(byte) in ASCII_WHITESPACE:
        return _SPACE if byte == 0x20 else _BREAK
    if byte < 0x20 or byte in _MULTIBYTE_SPACE_LEAD_BYTES:
        return _OTHER
    if byte < 0x7F:
        return _ALPHANUMERIC if chr(byte).isalnum() else _PUNCTUATION
    return _SOLID


def _build_byte_level_alphabet() -> str:
    """Map visible Latin-1 bytes to themselves and all other bytes to code points from U+0100."""
    is_invisible = [byte == 0x20 or not chr(byte).isprintable() for byte in range(256)]
    substitutes = zip(range(256), accumulate(is_invisible, initial=0x100))
    return "".join(
        chr(code_point if is_invisible[byte] else byte)
        for byte, code_point in substitutes
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))
_ALPHABET = _build_byte_level_alphabet()


class BatchTokenizer:
    """Encodes texts without adding special tokens, treating special token strings as plain text.

    A plain byte-level tokenizer never merges across certain boundaries, so texts are split there
    and only chunks missing from the worker's cache are encoded. Other tokenizers get whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._can_cut = _is_plain_byte_level(json.loads(definition))
        self._chunks: dict[bytes, bytes] = {}
        self._memo_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text counts. Nulls are treated as empty."""
        data, offsets = arrays.bytes_and_offsets(texts)
        if self._can_cut:
            boundaries = _find_safe_boundaries(data, offsets)
            chunks = arrays.to_binary_array(
                data, np.diff(boundaries)
            ).dictionary_encode()
            ids, id_offsets = arrays.bytes_and_offsets(
                self._recall(chunks.dictionary).take(chunks.indices)
            )
            id_offsets = id_offsets[np.searchsorted(boundaries, offsets)]
        else:
            encoded = [self._encode_whole(text or "") for text in texts.to_pylist()]
            ids, id_offsets = arrays.bytes_and_offsets(pa.array(encoded, pa.binary()))
        return ids.view(np.uint32), np.diff(id_offsets) // 4

    def token_bytes(self) -> pa.Array:
        """Return the bytes of each token id in a byte-level vocabulary."""
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        }
        char_to_byte = {char: bytes([byte]) for byte, char in enumerate(_ALPHABET)}
        decoded_tokens = (
            b"".join(char_to_byte.get(char) or char.encode() for char in token)
            for token in (
                id_to_token.get(token_id, "")
                for token_id in range(max(id_to_token) + 1)
            )
        )
        return pa.array(decoded_tokens, pa.binary())

    def _encode_whole(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _recall(self, chunks: pa.Array) -> pa.Array:
        """Return the ids of distinct chunks, encoding cache misses. A full cache is cleared."""
        if self._memo_bytes > _MEMO_BYTES:
            self._chunks, self._memo_bytes = {}, 0
        keys = chunks.to_numpy(zero_copy_only=False)
        cached = pa.array([*map(self._chunks.get, keys)], pa.binary())
        is_miss = cached.is_null()
        encoded = self._encode_chunks(misses := chunks.filter(is_miss))
        self._chunks.update(zip(keys[is_miss.to_numpy(False)], encoded.to_numpy(False)))
        self._memo_bytes += (
            misses.nbytes + encoded.nbytes + _BYTES_PER_ENTRY * len(misses)
        )
        return pc.replace_with_mask(cached, is_miss, encoded)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks. Latin words need no pre-tokenization and go directly to the model."""
        word_mask = pc.match_substring_regex(
            chunks.cast(pa.string()), _LATIN_WORD_PATTERN
        )
        ids = array("I")
        offsets = [0]
        tokenize = self._model.tokenize
        get_id = attrgetter("id")
        for chunk, is_word in zip(
            chunks.to_numpy(False), word_mask.to_numpy(False).tolist()
        ):
            if is_word:
                ids.extend(
                    map(
                        get_id,
                        tokenize(codecs.charmap_decode(chunk, None, _ALPHABET)[0]),
                    )
                )
            else:
                ids.frombytes(self._encode_whole(chunk.decode()))
            offsets.append(len(ids))
        return arrays.to_binary_array(
            np.array(ids, np.uint32), np.diff(offsets) * ids.itemsize
        )


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _find_safe_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets where the byte-level pre-tokenizer splits regardless of context.

    These fall before the last whitespace character preceding a word, after that character unless
    it is a space, and between an ASCII letter or digit and ASCII punctuation.
    """
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    current = byte_classes[:-1]
    following = byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    precedes_word = (following >= _SOLID) & ~is_boundary[1:-1]
    is_last_break = (current == _BREAK) & precedes_word
    is_boundary[:-2] |= ((current == _SPACE) & precedes_word) | is_last_break
    is_boundary[1:-1] |= is_last_break | (
        (current == _ALPHANUMERIC) & (following == _PUNCTUATION)
    )
    return np.flatnonzero(is_boundary)
