"""Test the array helpers against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from metriclode.llm import arrays
from metriclode.llm.batches import BoundedCache, bounded_batches

uint64_values = st.integers(0, 3) | st.integers(0, 2**20) | st.integers(0, 2**64 - 1)
hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(
    st.lists(st.tuples(uint64_values, uint64_values, uint64_values), min_size=1),
    st.integers(1, 3),
)
def test_stable_argsort_matches_builtin_sort(rows, num_columns):
    columns = np.array(rows, np.uint64).T[:num_columns]
    expected = sorted(range(len(rows)), key=lambda i: rows[i][:num_columns])
    assert arrays.stable_argsort(*columns).tolist() == expected


@hypothesis_settings
@given(st.lists(uint64_values), st.booleans())
def test_pack_unpack_round_trip(values, ascending):
    values = sorted(values) if ascending else values
    packed = arrays.pack(np.array(values, np.uint64), ascending)
    assert arrays.unpack(packed, np.uint64).tolist() == values


@hypothesis_settings
@given(st.sets(st.integers(0, 30)), st.lists(st.integers(-5, 35)))
def test_find_sorted_returns_index_or_minus_one(keys, queries):
    index_by_key = {key: index for index, key in enumerate(sorted(keys))}
    indices = arrays.find_sorted(
        np.array([*index_by_key], np.int64), np.array(queries, np.int64)
    )
    assert indices.tolist() == [index_by_key.get(query, -1) for query in queries]


def test_from_blobs_decodes_sliced_array():
    blobs = arrays.to_blobs(np.array([7, 1, 2**24 - 1, 5]), [1, 0, 3], width=3)
    values, lengths = arrays.from_blobs(blobs[1:], width=3)
    assert (values.tolist(), lengths.tolist()) == ([1, 2**24 - 1, 5], [0, 3])


def test_bounded_batches_rebatches_by_size_without_losing_rows():
    texts = ["a" * 30, None, "b" * 500, "", *["c" * 40] * 9]
    batches = pa.table({"text": texts}).to_batches(2)
    output_batches = [
        batch["text"].to_pylist() for batch in bounded_batches(batches, "text", 100)
    ]
    assert sum(output_batches, []) == texts
    assert all(
        sum(len(text or "") for text in batch[:-1]) < 100 for batch in output_batches
    )


def test_bounded_cache_does_not_exceed_capacity():
    cache = BoundedCache(str.upper, capacity=3)
    assert [cache[letter] for letter in "abcdefa"] == list("ABCDEFA")
    assert len(cache) <= 3
