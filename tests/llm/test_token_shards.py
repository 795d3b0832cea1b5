"""Test grammar compression round trips and check token shards against the tokenizers library."""

import zlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from metriclode.llm import jobs
from metriclode.llm.grammar import compress
from metriclode.llm.token_shards import (
    read_token_range,
    read_token_shards,
    write_token_shards,
)
from metriclode.llm.tokenizing import BatchTokenizer
from tests.llm.corpora import (
    document,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, select_fields, collect_rows


def load_reference_encoder(name=jobs.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(str(jobs.resolve_tokenizer_path(name)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 2**32 - 1]), min_size=1),
    st.integers(1, 60),
    st.data(),
)
def test_compression_round_trips_any_slice(unit, repeats, data):
    ids = np.array(unit * repeats, np.uint32)
    grammar = compress(ids)
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.expand().tolist() == ids.tolist()
    assert grammar.extract(start, stop).tolist() == ids[start:stop].tolist()


def test_repeats_compress_to_nested_rules():
    assert len(compress(np.zeros(100_000, np.uint32)).sequence) < 40
    phrase = np.random.default_rng(0).permutation(70_000).astype(np.uint32)
    grammar = compress(ids := np.tile(phrase, 5))
    assert len(grammar.sequence) < len(ids) / 100
    expected_rule_lengths = (
        grammar.lengths[grammar.left] + grammar.lengths[grammar.right]
    )
    assert (grammar.lengths[len(phrase) :] == expected_rule_lengths).all()
    assert (grammar.extract(69_000, 150_001) == ids[69_000:150_001]).all()


def test_sparse_repeated_passage_compresses_to_single_symbol():
    noise = np.arange(1_000, 201_000, dtype=np.uint32).reshape(5, -1)
    ids = np.hstack([noise, np.tile(np.arange(1_000, dtype=np.uint32), (5, 1))]).ravel()
    grammar = compress(ids)
    assert len(grammar.sequence) == noise.size + 5
    assert (grammar.expand() == ids).all()
    assert (grammar.extract(39_000, 83_000) == ids[39_000:83_000]).all()


@pytest.mark.parametrize("skew", [1.1, 1.5, 3.0])
def test_no_frequent_pairs_remain_after_compression(skew):
    ids = (np.random.default_rng(0).zipf(skew, 100_000) % 50_000).astype(np.uint32)
    grammar = compress(ids)
    pair_counts, last_end_by_pair = Counter(), {}
    for index, pair in enumerate(pairwise(grammar.sequence.tolist())):
        if last_end_by_pair.get(pair) != index:
            pair_counts[pair] += 1
            last_end_by_pair[pair] = index + 1
    assert max(pair_counts.values()) < 4
    assert (grammar.expand() == ids).all()


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_chunking_preserves_token_ids(name):
    rng = np.random.default_rng(0)
    parts = [*"  \n\n\t\r\x1c\x85 　aBé×中1².,'😀", "'s", "'ll", "the", "<|endoftext|>"]
    texts = [
        None,
        *("".join(rng.choice(parts, rng.integers(12))) for _ in range(5_000)),
    ]
    tokenizer = BatchTokenizer(jobs.resolve_tokenizer_path(name).read_text("utf-8"))
    ids, lengths = tokenizer.encode(pa.array(texts))
    actual = [text_ids.tolist() for text_ids in np.split(ids, np.cumsum(lengths)[:-1])]
    assert actual == [*map(load_reference_encoder(name), texts)]


def test_job_handles_edge_case_rows(spark, corpus):
    encode = load_reference_encoder()

    def build_expected_row(doc):
        ids = np.array([*encode(doc["text"]), 0], "<u4")
        return {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_crc32": zlib.crc32(ids),
        }

    rows = sorted(
        collect_rows(jobs.token_shard_index(spark, corpus.dir)),
        key=lambda row: row["start"],
    )
    columns = ("doc_id", "n_tokens", "ids_crc32")
    assert_same_rows(
        select_fields(rows, *columns), map(build_expected_row, corpus.rows("documents"))
    )
    assert [row["start"] for row in rows] == [
        0,
        *accumulate(row["n_tokens"] for row in rows[:-1]),
    ]
    assert rows == sorted(
        rows, key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0)
    )


def test_reads_token_ranges_across_shards(spark, tmp_path, without_broadcasts):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [document(i, generate_text(i % 7)) for i in reversed(range(60))]
        )
    )
    tokenizer_path = jobs.resolve_tokenizer_path(jobs.TOKENIZER_FILE)
    shard_dir = str(tmp_path)
    write_token_shards(
        docs_df, shard_dir, tokenizer_path, end_id=50256, shard_bytes=2_000
    )
    encode = load_reference_encoder()
    expected_ids = [
        token for i in range(60) for token in (*encode(generate_text(i % 7)), 50256)
    ]

    stored_rows = sorted(
        collect_rows(read_token_shards(spark, shard_dir)), key=lambda row: row["start"]
    )
    assert (
        b"".join(row["token_bytes"] for row in stored_rows)
        == np.array(expected_ids, "<u4").tobytes()
    )
    for start, stop in [(1_000, 7_777), (len(expected_ids) - 3, 10**9), (5, 5)]:
        range_rows = collect_rows(
            read_token_range(spark, shard_dir, start, stop).orderBy("start")
        )
        assert [
            token for row in range_rows for token in row["token_ids"]
        ] == expected_ids[start:stop]
