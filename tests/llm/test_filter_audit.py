"""Test the filter audit against a brute-force Python reference that runs every filter order."""

import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from metriclode.llm import jobs
from metriclode.llm.filter_audit import (
    FilterSet,
    audit_filters,
    count_failure_combinations,
)
from tests.llm.corpora import (
    document,
    make_documents_df,
    make_edge_case_documents,
    plain_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, group_rows, collect_rows

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def get_failed_filters(doc: dict, docs: list[dict]) -> set[str]:
    text, doc_id = doc["text"] or "", doc["doc_id"]
    words = plain_words(text)
    same_text_ids = (other["doc_id"] for other in docs if (other["text"] or "") == text)
    failed_by_filter = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": doc_id is not None
        and any(
            other_id is not None and other_id < doc_id for other_id in same_text_ids
        ),
    }
    return {name for name, failed in failed_by_filter.items() if failed}


def audit_all_filter_orders(docs: list[dict], labels: list[tuple]) -> list[dict]:
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    evaluated_docs = [doc | {"fails": get_failed_filters(doc, docs)} for doc in docs]
    rows, shapley = [], Counter()
    for source, source_docs in group_rows(
        evaluated_docs, lambda doc: doc["source"] or ""
    ).items():
        for order in permutations("ABCDE"):
            remaining, already_removed = source_docs, []
            for step, name in enumerate(order, start=1):
                removed = [doc for doc in remaining if name in doc["fails"]]
                remaining = [doc for doc in remaining if name not in doc["fails"]]
                counts = {
                    "kept": len(remaining),
                    "removed": len(removed),
                    "redundant": sum(name in doc["fails"] for doc in already_removed),
                    "unique_fails": sum(doc["fails"] == {name} for doc in source_docs),
                    "good_lost": sum(doc["doc_id"] in good_ids for doc in removed),
                    "toxic_lost": sum(doc["doc_id"] in toxic_ids for doc in removed),
                }
                rows.append(
                    {"part": source, "filter_order": "".join(order), "step": step}
                    | counts
                )
                already_removed += removed
                shapley[source, name] += len(removed)
    return [
        r | {"shapley": shapley[r["part"], r["filter_order"][r["step"] - 1]]}
        for r in rows
    ]


def test_job_matches_brute_force_reference(spark, tiny):
    labels = [tuple(row.values()) for row in tiny.rows("labels")]
    result_df = jobs.filter_interactions(spark, tiny.dir)
    assert_same_rows(result_df, audit_all_filter_orders(tiny.rows("documents"), labels))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]


def test_handles_boundary_values_edge_cases_and_skewed_duplicates(
    spark, without_broadcasts
):
    boundary_texts = [
        *(generate_text(1, word_count) for word_count in (49, 50)),
        *(
            generate_text(2, distinct_count - 1) + " again" * (101 - distinct_count)
            for distinct_count in (64, 65)
        ),
        *(
            "A" * uppercase_count + "É😀" * 47 + "é" * (6 - uppercase_count)
            for uppercase_count in (5, 6)
        ),
        *(f"{generate_text(3)} {symbol}" for symbol in "#$%&*|<"),
        *(generate_text(4) + suffix for suffix in ("", " ", "")),
    ]
    docs = [document(i, text, "borders") for i, text in enumerate(boundary_texts)]
    docs += [
        document(300 - i, generate_text(5), ("a", "b", "", None)[i % 4])
        for i in range(200)
    ]
    docs += [
        *make_edge_case_documents(),
        document(-5, generate_text(9007), "a"),
        document(None, generate_text(5)),
    ]
    labels = [(i, i % 2, None if i % 5 == 0 else i % 3) for i in range(0, 320, 3)]
    labels += [
        (9007, 1, 0),
        (9007, 0, 1),
        (9007, 1, 0),
        (None, 1, 1),
        (9001, None, None),
    ]
    input_dfs = with_conflicting_columns(
        make_documents_df(spark, docs)
    ), with_conflicting_columns(spark.createDataFrame(labels, LABEL_SCHEMA))
    assert_same_rows(audit_filters(*input_dfs), audit_all_filter_orders(docs, labels))


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    original_hash = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *columns: original_hash(*columns) % 2)
    docs_df = make_documents_df(
        spark, [document(i, generate_text(i % 20)) for i in range(23)]
    )
    counts = collect_rows(
        count_failure_combinations(docs_df, spark.createDataFrame([], LABEL_SCHEMA))
    )
    assert {row["failures"]: row["documents"] for row in counts} == {0: 20, 16: 3}


def test_supports_custom_filter_set(spark):
    docs_df = make_documents_df(
        spark, [document(i, text) for i, text in enumerate(["x", "x", "y", "y", "z"])]
    )
    filters = FilterSet({"x": lambda text, words: text == "x"}, copies="=")
    audit_rows = collect_rows(
        audit_filters(docs_df, spark.createDataFrame([], LABEL_SCHEMA), filters)
    )
    removed_counts = {
        (row["filter_order"], row["step"]): row["removed"] for row in audit_rows
    }
    assert removed_counts == {("x=", 1): 2, ("x=", 2): 1, ("=x", 1): 2, ("=x", 2): 1}
    with pytest.raises(ValueError, match="name of its own"):
        FilterSet(filters.rules, copies="x")
