"""Test exact deduplication against DuckDB, a pure-Python reference and handwritten cases."""

import hashlib

import pytest

from metriclode.llm import jobs, jobs_sql
from metriclode.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    document,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, group_rows, collect_rows


def reference_duplicate_groups(docs):
    def sort_key(doc):
        return -len(doc["text"] or ""), doc["doc_id"] is None, doc["doc_id"] or 0

    groups = group_rows(
        docs, lambda doc: b"".join((doc["text"] or "").encode().split())
    )
    for content, group in groups.items():
        doc_ids = [doc["doc_id"] for doc in sorted(group, key=sort_key)]
        group_fields = {
            "group_size": len(doc_ids),
            "text_sha256": hashlib.sha256(content).hexdigest(),
        }
        for rank, doc_id in enumerate(doc_ids):
            yield {
                "doc_id": doc_id,
                "keep_id": doc_ids[0],
                "kept": rank == 0,
            } | group_fields


def test_job_matches_sql_and_python_references(spark, corpus):
    marked_rows = collect_rows(jobs.exact_duplicates(spark, corpus.dir))
    assert_same_rows(marked_rows, reference_duplicate_groups(corpus.rows("documents")))
    assert_same_rows(marked_rows, corpus.sql(jobs_sql.EXACT_DUPLICATES_SQL))


@pytest.mark.parametrize("sieve_bits", [26, 1])
def test_each_stage_resolves_collisions_from_previous_stage(
    spark, monkeypatch, sieve_bits
):
    monkeypatch.setattr("metriclode.operators.sieve._SLOT_BITS", sieve_bits)
    texts = {
        1: "abcd",
        2: "a b\ncd",
        3: "ab c\td",
        4: "abce",
        5: "xbcd",
        6: "abcde",
        7: "ab cd",
    }
    docs_df = make_documents_df(
        spark, [document(*pair) for pair in [*texts.items(), (None, "abcd  ")]]
    )
    marked_rows = collect_rows(mark_exact_duplicates(docs_df, prefix_bytes=2))
    assert {
        row["doc_id"]: (row["keep_id"], row["group_size"], row["kept"])
        for row in marked_rows
    } == {
        **{doc_id: (2, 4, doc_id == 2) for doc_id in (1, 2, 3, None)},
        **{doc_id: (doc_id, 1, True) for doc_id in (4, 5, 6, 7)},
    }


def test_keeps_one_row_from_large_duplicate_group(spark, without_broadcasts):
    rows = [document(0, "the same")] * 300 + [
        document(i, generate_text(i)) for i in range(1, 50)
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row["doc_id"] for row in collect_rows(deduplicated_df)) == list(
        range(50)
    )
    assert_conflicting_columns_preserved(collect_rows(deduplicated_df))
