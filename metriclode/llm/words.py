"""Splitting batches of texts into hashed words inside a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from metriclode.llm.arrays import list_lengths


class WordBatch(NamedTuple):
    """A batch's distinct words as 64-bit ``hashes``, each token's ``index`` among them, and the
    ``lengths`` of the texts in tokens.
    """

    hashes: np.ndarray
    index: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> WordBatch:
    """The runs of characters between ASCII white space, with A to Z in lower case."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = lists.flatten().cast(pa.binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return WordBatch(hashes, encoded.indices.to_numpy(), list_lengths(lists))
