"""Test the backtracking BPE encoder against tiktoken."""

import base64
import hashlib
import random
from functools import cache

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from metriclode.llm import bpe, jobs
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    document,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


@cache
def both_encoders(vocabulary: bpe.Vocabulary):
    token_rank_pairs = map(bytes.split, vocabulary.rank_lines.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in token_rank_pairs}
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.Codec(vocabulary), reference_encoding.encode_ordinary


@cache
def published(name=jobs.RANK_FILE):
    return bpe.Vocabulary.read(jobs.resolve_tokenizer_path(name))


def assert_same_ids(vocabulary, texts):
    codec, reference_encode = both_encoders(vocabulary)
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == [reference_encode(text) for text in texts]
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("name", [jobs.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
@settings(deadline=None, database=None, max_examples=200)
@given(
    st.text(st.characters(exclude_categories=["Cn", "Cs"]))
    | st.text("ae nt's=-.0\n é中")
)
def test_matches_tiktoken_on_arbitrary_text(name, text):
    assert_same_ids(published(name), [text])


def test_matches_tiktoken_on_long_pretokens():
    letters = "".join(random.Random(0).choices("etaoinsh", k=20_000))
    assert_same_ids(
        published(), [letters, "a" * 10_001, "=" * 5_003, " " * 999 + "x", "01" * 900]
    )


@pytest.mark.parametrize("seed", range(5))
def test_matches_tiktoken_with_arbitrary_merge_ranks(seed):
    rng = random.Random(seed)

    def generate_word(max_length):
        return "".join(rng.choices("abc", k=rng.randint(2, max_length)))

    merged_tokens = dict.fromkeys(generate_word(5).encode() for _ in range(60))
    tokens = [bytes([byte]) for byte in range(256)] + list(merged_tokens)
    rank_lines = b"\n".join(
        b"%s %d" % (base64.b64encode(t), rank) for rank, t in enumerate(tokens)
    )
    assert_same_ids(bpe.Vocabulary(rank_lines), [generate_word(30) for _ in range(300)])


def test_round_trip_job_handles_edge_cases(spark, corpus):
    def build_expected_row(doc):
        token_ids = both_encoders(published())[1](text := doc["text"] or "")
        return {
            "doc_id": doc["doc_id"],
            "n_tokens": len(token_ids),
            "ids_sha256": hashlib.sha256(
                " ".join(map(str, token_ids)).encode()
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }

    digests_df = jobs.bpe_round_trip(spark, corpus.dir)
    assert_same_rows(digests_df, map(build_expected_row, corpus.rows("documents")))


def test_standalone_decode_restores_text_and_handles_invalid_ids(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [document(1, "héllo 😀")])
    )
    [row] = rows = collect_rows(
        bpe.decode_tokens(bpe.encode_texts(docs_df, published()), published())
    )
    assert row["decoded"].decode() == row["text"]
    assert_conflicting_columns_preserved(rows)

    token_ids = pa.array(
        [None, [], [64, 10**6], [-1], [64, None], [64]], pa.list_(pa.int32())
    )
    decoded = both_encoders(published())[0].decode(token_ids)
    assert decoded.to_pylist() == [b"", b"", None, None, None, b"a"]
