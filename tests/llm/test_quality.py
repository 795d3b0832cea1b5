"""Test quality rules against DuckDB, a Python reference implementation and hand-written cases."""

import re
from collections import Counter

from metriclode.llm import jobs, jobs_sql
from metriclode.llm.quality import QualityRules, assess_quality, filter_by_quality
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    document,
    make_documents_df,
    plain_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, group_rows, get_executed_plan, collect_rows

BOILERPLATE_LINE = "Sign up for our 3 letters"


def test_job_matches_sql_and_uses_no_python_udfs(spark, corpus):
    verdicts_df = jobs.quality_verdicts(spark, corpus.dir)
    assert_same_rows(verdicts_df, corpus.sql(jobs_sql.QUALITY_ASSESSMENT_SQL))
    assert not re.search("Python|Pandas|InArrow", get_executed_plan(verdicts_df))


def reference_quality_metrics(text: str) -> dict:
    words = plain_words(text)
    lines = [*filter(plain_words, text.split("\n"))]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len({*lines}),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    }


def reference_verdicts(docs: list[dict]):
    def normalize_line(line: str) -> str:
        return re.sub("[0-9]+", "0", "".join(plain_words(line)).lower())

    for source_docs in group_rows(docs, "source").values():
        distinct_docs = {
            tuple(map(normalize_line, (doc["text"] or "").split("\n")))
            for doc in source_docs
        }
        doc_freq = Counter(line for lines in distinct_docs for line in {*lines} - {""})
        boilerplate = {
            line
            for line, n in doc_freq.items()
            if n > 50 or n > max(4, len(distinct_docs) / 10)
        }
        for doc in source_docs:
            text, metrics = doc["text"] or "", reference_quality_metrics(
                doc["text"] or ""
            )
            removed_lengths = [
                len(line) + 1
                for line in text.split("\n")
                if normalize_line(line) in boilerplate
            ]
            depleted = bool(removed_lengths) and len(text) + 1 - sum(
                removed_lengths
            ) < max(50, (len(text) + 1) / 5)
            verdict = {
                "depleted": depleted,
                "kept": not (depleted or metrics["base_failed"]),
            }
            yield {
                "doc_id": doc["doc_id"],
                "n_removed_lines": len(removed_lengths),
            } | metrics | verdict


def test_job_matches_python_reference(spark, corpus):
    expected = reference_verdicts(corpus.rows("documents"))
    assert_same_rows(jobs.quality_verdicts(spark, corpus.dir), expected)


def test_metrics_match_hand_computed_values(spark):
    ngram = "a b c d e f g h"
    texts = [
        f"{ngram} X {ngram} Y",
        "é# <\n \né# <\n \né#  <",
        "w " * 9,
        "w " * 8,
        "ab " * 50_000,
    ]
    rows = collect_rows(
        assess_quality(make_documents_df(spark, map(document, range(5), texts)))
    )
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {
        row["doc_id"]: tuple(row[column] for column in columns) for row in rows
    } == {
        0: (18, 18, 0, 0, 16),
        1: (6, 9, 6, 1, 0),
        2: (9, 9, 0, 0, 9),
        3: (8, 8, 0, 0, 0),
        4: (50_000, 100_000, 0, 0, 50_000),
    }


def test_removes_boilerplate_lines_per_host(spark, without_broadcasts):
    legal_notice = generate_text(100)
    rows = [
        document(i, f"{BOILERPLATE_LINE}\n{generate_text(i)}\n\n{legal_notice}", "shop")
        for i in range(5)
    ]
    rows += [
        document(
            5,
            f"SIGN  up for our 12 letters\n{generate_text(5)}\n{BOILERPLATE_LINE}",
            "shop",
        ),
        document(6, f"{legal_notice}\nlittle else", "shop"),
        document(7, f"{BOILERPLATE_LINE}\n{generate_text(7)}", None),
        *[document(8, generate_text(8), "shop")] * 40,
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    cleaned_df = filter_by_quality(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(cleaned_rows := collect_rows(cleaned_df))
    assert sorted((row["doc_id"], row["text"]) for row in cleaned_rows) == [
        *((i, f"{generate_text(i)}\n") for i in range(5)),
        (5, generate_text(5)),
        (7, f"{BOILERPLATE_LINE}\n{generate_text(7)}"),
        *[(8, generate_text(8))] * 40,
    ]


def test_max_line_documents_applies_regardless_of_host_size(spark):
    rows = [
        document(
            i, generate_text(i) + f"\n{BOILERPLATE_LINE}" * (i < 4) + "\nhi" * (i < 3)
        )
        for i in range(60)
    ]
    assessed_rows = collect_rows(
        assess_quality(
            make_documents_df(spark, rows), QualityRules(max_line_documents=3)
        )
    )
    removed_counts = {row["doc_id"]: row["n_removed_lines"] for row in assessed_rows}
    assert removed_counts == {i: i < 4 for i in range(60)}
    assert all(row["kept"] for row in assessed_rows)
