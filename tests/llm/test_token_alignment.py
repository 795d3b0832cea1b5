"""Test token alignment against a byte-by-byte reference that runs both tokenizers on full texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from metriclode.llm import jobs
from metriclode.llm.token_alignment import align_tokenizers, coalesce_intervals
from metriclode.llm.tokenizer_pair import TokenizerPair
from tests.llm.corpora import (
    document,
    make_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(256 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*PRINTABLE_BYTES}))
}


def get_tokenizer_paths() -> list[str]:
    return [
        str(jobs.resolve_tokenizer_path(name))
        for name in (jobs.TOKENIZER_FILE, jobs.PIECE_FILE)
    ]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    byte_level = Tokenizer.from_file(get_tokenizer_paths()[0])
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(model_file=get_tokenizer_paths()[1])


def piece_to_bytes(piece: str) -> bytes:
    byte_match = re.fullmatch("<0x(..)>", piece)
    return (
        bytes.fromhex(byte_match[1]) if byte_match else piece.replace("▁", " ").encode()
    )


def reference_alignment(text: str | None) -> dict:
    tokenizer_a, tokenizer_b = libraries()
    prefixed_text = " " + (text or "")
    a_ids, b_ids = tokenizer_a.encode(
        prefixed_text, add_special_tokens=False
    ).ids, tokenizer_b.encode(text or "")
    tokenizations = [
        [
            bytes(map(CHAR_TO_BYTE.get, tokenizer_a.id_to_token(token_id)))
            for token_id in a_ids
        ],
        [piece_to_bytes(tokenizer_b.id_to_piece(token_id)) for token_id in b_ids],
    ]
    if not text or any(
        b"".join(tokens) != prefixed_text.encode() for tokens in tokenizations
    ):
        a_ids, b_ids, tokenizations = [], [], [[], []]
    byte_to_token_maps = [
        [index for index, token in enumerate(tokens) for _ in token]
        for tokens in tokenizations
    ]
    group_ends = sorted(
        set.intersection(*({*accumulate(map(len, tokens))} for tokens in tokenizations))
    )
    groups = (
        "|".join(
            ",".join(str(ids[index]) for index in sorted({*byte_to_token[start:end]}))
            for ids, byte_to_token in zip((a_ids, b_ids), byte_to_token_maps)
        )
        for start, end in pairwise([0, *group_ends])
    )
    links = sorted({*zip(*byte_to_token_maps)})
    return {
        "a_ids": a_ids,
        "b_ids": b_ids,
        "groups": ";".join(groups),
        "group_ends": group_ends,
        "link_a": [i for i, _ in links],
        "link_b": [j for _, j in links],
    }


def reference_corpus_alignment(docs: list[dict]) -> tuple[list[dict], list[dict]]:
    def get_id_pairs(row):
        return [
            (row["a_ids"][i], row["b_ids"][j])
            for i, j in zip(row["link_a"], row["link_b"])
        ]

    rows = [
        {"doc_id": doc["doc_id"]} | reference_alignment(doc["text"]) for doc in docs
    ]
    counts = Counter(pair for row in rows for pair in get_id_pairs(row))
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for row in rows:
        row["link_counts"] = [counts[pair] for pair in get_id_pairs(row)]
        row["link_is_best"] = [
            counts[pair] == max_counts[pair[1]] for pair in get_id_pairs(row)
        ]
    return rows, [
        {
            "a_id": a_id,
            "b_id": b_id,
            "links": count,
            "is_best": count == max_counts[b_id],
        }
        for (a_id, b_id), count in counts.items()
    ]


@given(st.lists(st.tuples(st.booleans(), st.booleans()), max_size=40))
def test_coalesce_intervals_finds_all_overlaps_and_shared_boundaries(splits):
    end_offsets = [
        [i + 1 for i, split in enumerate([*splits, (True, True)]) if split[side]]
        for side in (0, 1)
    ]
    a_intervals, b_intervals = (
        [*enumerate(pairwise([0, *ends]))] for ends in end_offsets
    )
    result = coalesce_intervals(
        *(np.diff(ends, prepend=0).astype(np.int32) for ends in end_offsets)
    )
    overlaps = [
        (i, j)
        for (i, x), (j, y) in product(a_intervals, b_intervals)
        if x[0] < y[1] and y[0] < x[1]
    ]
    assert [*zip(result.link_a, result.link_b)] == overlaps
    for ends, boundaries in zip(end_offsets, (result.a_borders, result.b_borders)):
        assert [ends[count - 1] for count in boundaries[1:]] == sorted(
            {*end_offsets[0]} & {*end_offsets[1]}
        )


def test_job_matches_python_reference(spark, corpus):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_a": len(row["a_ids"]),
            "n_b": len(row["b_ids"]),
            "n_groups": len(row["group_ends"]),
            "n_links": len(row["link_a"]),
            "n_best": sum(row["link_is_best"]),
            "count_sum": sum(row["link_counts"]),
            "groups_sha256": row["groups"]
            and hashlib.sha256(row["groups"].encode()).hexdigest(),
        }
        for row in reference_corpus_alignment(corpus.rows("documents"))[0]
    ]
    assert_same_rows(jobs.tokenizer_alignment(spark, corpus.dir), expected)


@pytest.mark.parametrize("block_bytes", [1, 2_000])
def test_edge_cases_match_reference_with_broadcast_and_joined_counts(
    spark, without_broadcasts, block_bytes
):
    rng = random.Random(13)
    fragments = [
        *"   \n\t\r\0\xa0 é😀中.'7",
        "'s",
        "the",
        "ing",
        "<s>",
        "<unk>",
        "<0x41>",
        " " * 17,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(300)]
    texts += [" ", "  ", "a ", "a  ", " a", "a▁b", "▁", "<|endoftext|>", "�"]
    docs = [
        document(i, text) for i, text in enumerate(texts)
    ] + make_edge_case_documents(long_words=500)
    docs_df = with_conflicting_columns(make_documents_df(spark, docs))
    alignment = align_tokenizers(
        docs_df, TokenizerPair.read(*get_tokenizer_paths()), block_bytes
    )
    expected_rows, expected_pairs = reference_corpus_alignment(docs)
    assert_same_rows(alignment.id_pairs(), expected_pairs)
    assert_same_rows(alignment.documents(), expected_rows)
    assert_same_rows(alignment.documents(broadcast_pairs=0), expected_rows)


def test_invalid_utf8_produces_no_tokens(spark):
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    [row] = collect_rows(
        align_tokenizers(
            docs_df, TokenizerPair.read(*get_tokenizer_paths())
        ).documents()
    )
    assert (
        row["a_ids"] == row["b_ids"] == row["link_counts"] == [] and row["groups"] == ""
    )
