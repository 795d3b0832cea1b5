"""NumPy helpers for ragged arrays, and compact binary encodings for shuffling and storing them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# Packed arrays are already compressed and their rows are large, so Parquet should not buffer 100
# rows before checking the page size, or read thousands of rows at once.
PACKED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(is_run_start(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def stable_argsort(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows of non-negative integers.

    For keys wider than 16 bits, NumPy's sort is several times faster than its argsort. This
    therefore uses an LSD radix sort, where each pass packs the row index and as many key bits as
    fit into a 64-bit integer.
    """
    if len(columns) == 1 and columns[0].max(initial=0) < 1 << 16:
        return np.argsort(columns[0].astype(np.uint16), kind="stable")
    row_indices = np.arange(len(columns[0]), dtype=np.uint64)
    index_bits = len(row_indices).bit_length()
    digits: list[np.ndarray] = []
    used_bits = 64
    for column in reversed(columns):
        remaining = column.astype(np.uint64)
        bits_left = int(column.max(initial=0)).bit_length()
        while bits_left:
            if used_bits == 64:
                digits.append(np.zeros_like(row_indices))
                used_bits = index_bits
            digits[-1] |= remaining << np.uint64(used_bits)
            chunk_bits = min(bits_left, 64 - used_bits)
            remaining >>= np.uint64(chunk_bits)
            used_bits = used_bits + chunk_bits
            bits_left = bits_left - chunk_bits
    order = None
    for digit in digits:
        keys = (digit if order is None else digit[order]) | row_indices
        keys.sort()
        permutation = (keys & np.uint64((1 << index_bits) - 1)).view(np.int64)
        order = permutation if order is None else order[permutation]
    return row_indices.view(np.int64) if order is None else order


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance, and each value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


class IntHashIndex:
    """A hash index over distinct integers. Calling it returns each query's index, or -1."""

    def __init__(self, keys: np.ndarray) -> None:
        self._index = pd.Index(keys)

    def __call__(self, queries: np.ndarray) -> np.ndarray:
        return self._index.get_indexer(queries)


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Binary-search distinct ascending keys, returning each query's index or -1 if not found.

    This builds no hash table, and is faster than :class:`IntHashIndex` when consecutive queries are
    close in value.
    """
    if not len(keys):
        return np.full(len(queries), -1)
    indices = np.searchsorted(keys, queries)
    return np.where(keys.take(indices, mode="clip") == queries, indices, -1)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int]
) -> pa.ListArray:
    """Split ``values`` into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(data: np.ndarray, sizes: Sequence[int]) -> pa.Array:
    """Split an array's buffer into Arrow binary values of the given ``sizes`` in bytes."""
    offsets = pa.array(lengths_to_offsets(sizes), pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets, pa.py_buffer(data)]
    )


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each Arrow list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def to_blobs(values: np.ndarray, lengths: Sequence[int], width: int) -> pa.Array:
    """Encode runs of integers as binary values, keeping the low ``width`` bytes of each integer.

    Spark then shuffles each run as a single row, which avoids per-row overhead for every integer.
    """
    raw_bytes = np.ascontiguousarray(values, "<u8").view(np.uint8)
    data = np.empty(len(values) * width, np.uint8)
    for byte_idx in range(width):
        data[byte_idx::width] = raw_bytes[byte_idx::8]
    return to_binary_array(data, np.asarray(lengths) * width)


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`to_blobs`, returning the integers and their count per row."""
    data, offsets = bytes_and_offsets(blobs)
    values = np.zeros(len(data) // width, "<i8")
    for byte_idx in range(width):
        values.view(np.uint8)[byte_idx::8] = data[byte_idx::width]
    return values, np.diff(offsets) // width


def bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def hash_to_partition(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Map each 64-bit hash to one of ``num_partitions`` equal ranges, preserving sort order."""
    return (
        (hashes >> np.uint64(32)) * np.uint64(num_partitions) >> np.uint64(32)
    ).view(np.int64)


def pack(values: np.ndarray, ascending: bool = False) -> bytes:
    """Compress non-negative integers, using delta encoding if they are ``ascending``.

    Values are split into byte planes before compression, because the high bytes vary little.
    """
    values = values.astype("<u8")
    if ascending:
        values[1:] = np.diff(values)
    width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = values.view(np.uint8).reshape(-1, 8)[:, :width].T
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    chunks = [bytes([width, ascending])]
    for plane in planes:
        chunks += [
            compressor.compress(plane.copy()),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*chunks, compressor.flush()])


def unpack(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decompress the output of :func:`pack` into signed or unsigned 64-bit integers."""
    width, ascending = packed[:2]
    planes = np.frombuffer(zstandard.decompress(packed[2:]), np.uint8).reshape(
        width, -1
    )
    values = np.zeros(planes.shape[1], "<u8")
    for byte_idx, plane in enumerate(planes):
        values.view(np.uint8)[byte_idx::8] = plane
    return (np.cumsum(values) if ascending else values).view(dtype)
