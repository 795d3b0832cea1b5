"""Test the pipeline end to end, and every job on empty input tables."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from metriclode.llm import jobs
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_dataset,
    document,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import select_fields, collect_rows


def test_each_stage_processes_previous_stage_output(spark):
    original = generate_text(500, 400)
    banner = "Subscribe today"
    docs = [document(i, f"{generate_text(i)}\n{banner}", "large") for i in range(60)]
    docs += [document(i, generate_text(i), "small") for i in range(60, 66)]
    docs += [
        document(100, original, "large"),
        document(101, original.replace(" ", "  "), "large"),
        document(102, original + " postscript", "large"),
        document(103, "spam and eggs " * 30, "large"),
        *make_edge_case_documents(long_words=1_000),
    ]
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        input_df = with_conflicting_columns(
            make_documents_df(spark, select_fields(docs, *DOCUMENT_SCHEMA.names))
        )
        output_df = stage(spark, input_df, "unused")
        assert (
            output_df.dtypes == input_df.dtypes
            or stage is corpus_pipeline.STAGES[-1][1]
        )
        stage_outputs.append(docs := collect_rows(output_df))
    cleaned, exact_deduped, near_deduped, mixed, encoded = (
        Counter(r["doc_id"] for r in rows) for rows in stage_outputs
    )

    edge_case_ids = [None, None, 9007, 9007, 9007, -(2**63), 2**63 - 1]
    assert cleaned == Counter([*range(66), 100, 101, 102, *edge_case_ids])
    assert all(
        banner not in r["text"] and r["n_chars"] == len(r["text"])
        for r in stage_outputs[0]
    )
    assert cleaned - exact_deduped == Counter([100, 9007])
    assert exact_deduped - near_deduped == Counter([102])
    assert mixed.keys() < near_deduped.keys() and all(
        mixed[i] > 1 for i in range(60, 66)
    )
    assert encoded == mixed
    assert all(
        r["round_trips"] and r["n_tokens"] == len(r["token_ids"]) > 0
        for r in stage_outputs[-1]
    )


def test_run_encodes_documents_and_preserves_session_config(spark, tmp_path):
    session = spark.newSession()
    original_conf = session.conf.getAll
    docs = [document(i, generate_text(i)) for i in range(5)]
    encoded = collect_rows(
        corpus_pipeline.run(session, make_dataset(tmp_path, docs).dir)
    )
    assert sorted(row["doc_id"] for row in encoded if row["round_trips"]) == [*range(5)]
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.main_texts,
        jobs.temperature_mixture,
        jobs.bpe_round_trip,
        jobs.near_duplicates,
        jobs.katz_scores,
        jobs.quality_verdicts,
        jobs.exact_duplicates,
        jobs.token_shard_index,
        jobs.secret_findings,
        jobs.language_predictions,
        jobs.warc_round_trip,
        jobs.filter_interactions,
        jobs.tokenizer_alignment,
    ],
)
def test_empty_input_returns_empty_result(spark, tiny, tmp_path, job):
    for table_name in ("pages", "labels"):
        pq.write_table(
            tiny.arrow(table_name).slice(0, 0), tmp_path / f"{table_name}.parquet"
        )
    assert collect_rows(job(spark, make_dataset(tmp_path, []).dir)) == []
